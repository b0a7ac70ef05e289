-- Each customer's periods in one delivery country.
WITH lines AS (
  SELECT DISTINCT line_id, invoice_no, stock_code, quantity, invoice_datetime, unit_price, customer_id, country FROM invoice_lines),
clean AS (
  SELECT *, CAST(round(CAST(CAST(quantity AS DECIMAL(10,0)) * TRY_CAST(unit_price AS DECIMAL(18,4)) AS DECIMAL(29,4)), 2) AS DECIMAL(28,2)) AS amount
  FROM lines WHERE customer_id IS NOT NULL AND quantity > 0 AND unit_price > 0 AND isfinite(unit_price)),
moments AS (
  SELECT customer_id, invoice_datetime AS moment, count(*) AS lines, sum(amount) AS revenue,
         arg_min(trim(country), line_id) FILTER (WHERE country IS NOT NULL) AS country
  FROM clean WHERE invoice_datetime IS NOT NULL GROUP BY ALL),
named AS (
  SELECT *, last_value(country IGNORE NULLS) OVER (PARTITION BY customer_id ORDER BY moment ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM moments),
periods AS (
  SELECT *, count(CASE WHEN country <> before THEN 1 END) OVER (PARTITION BY customer_id ORDER BY moment) AS period FROM named),
versions AS (
  SELECT customer_id, period, max(country) AS country_name, min(moment) AS valid_from, CAST(sum(lines) AS BIGINT) AS lines,
         CAST(sum(revenue) AS DECIMAL(28,2)) AS revenue
  FROM periods GROUP BY customer_id, period)
SELECT customer_id, country_name, valid_from, lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to, lines, revenue
FROM versions
