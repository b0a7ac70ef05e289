-- Daily revenue and lines from the first to the last day with sales, empty days included.
WITH lines AS (SELECT DISTINCT line_id, quantity, invoice_datetime, unit_price, customer_id FROM invoice_lines),
clean AS (
  SELECT CAST(invoice_datetime AS DATE) AS d,
         CAST(round(CAST(CAST(quantity AS DECIMAL(10,0)) * TRY_CAST(unit_price AS DECIMAL(18,4)) AS DECIMAL(29,4)), 2) AS DECIMAL(18,2)) AS amount
  FROM lines
  WHERE customer_id IS NOT NULL AND quantity > 0 AND unit_price > 0 AND isfinite(unit_price) AND invoice_datetime IS NOT NULL),
daily AS (SELECT d, count(*) AS lines, sum(amount) AS revenue FROM clean GROUP BY d),
days AS (SELECT CAST(t AS DATE) AS d FROM range((SELECT CAST(min(d) AS TIMESTAMP) FROM daily),
                                               (SELECT CAST(max(d) AS TIMESTAMP) FROM daily) + INTERVAL 1 DAY, INTERVAL 1 DAY) r(t))
SELECT days.d AS full_date, CAST(year(days.d) * 10000 + month(days.d) * 100 + day(days.d) AS INTEGER) AS date_id,
       CAST(year(days.d) AS INTEGER) AS year, CAST(month(days.d) AS INTEGER) AS month, dayname(days.d) AS day_name,
       isodow(days.d) >= 6 AS is_weekend, CAST(coalesce(daily.lines, 0) AS BIGINT) AS lines,
       CAST(coalesce(daily.revenue, 0) AS DECIMAL(28,2)) AS revenue
FROM days LEFT JOIN daily ON days.d = daily.d
