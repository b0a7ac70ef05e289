-- Revenue and lines per month and delivery country.
WITH lines AS (SELECT DISTINCT line_id, invoice_no, stock_code, description, quantity, invoice_datetime, unit_price, customer_id, country FROM invoice_lines),
clean AS (
  SELECT line_id, invoice_no, stock_code, description, quantity, invoice_datetime,
         TRY_CAST(unit_price AS DECIMAL(18,4)) AS unit_price, customer_id, country,
         CAST(CAST(quantity AS DECIMAL(10,0)) * TRY_CAST(unit_price AS DECIMAL(18,4)) AS DECIMAL(29,4)) AS total_amount,
         CAST(round(CAST(CAST(quantity AS DECIMAL(10,0)) * TRY_CAST(unit_price AS DECIMAL(18,4)) AS DECIMAL(29,4)), 2) AS DECIMAL(18,2)) AS amount
  FROM lines
  WHERE customer_id IS NOT NULL AND quantity > 0 AND unit_price > 0 AND isfinite(unit_price)
)
SELECT CAST(year(invoice_datetime) AS INTEGER) AS year, CAST(month(invoice_datetime) AS INTEGER) AS month,
       country AS country_name, CAST(sum(amount) AS DECIMAL(28,2)) AS revenue, CAST(count(*) AS BIGINT) AS lines
FROM clean WHERE invoice_datetime IS NOT NULL AND country IS NOT NULL GROUP BY ALL
