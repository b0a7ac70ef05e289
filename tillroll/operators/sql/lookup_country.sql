-- Country id per cleaned line.
WITH lines AS (SELECT DISTINCT line_id, invoice_no, stock_code, description, quantity, invoice_datetime, unit_price, customer_id, country FROM invoice_lines),
clean AS (
  SELECT line_id, invoice_no, stock_code, description, quantity, invoice_datetime,
         TRY_CAST(unit_price AS DECIMAL(18,4)) AS unit_price, customer_id, country,
         CAST(CAST(quantity AS DECIMAL(10,0)) * TRY_CAST(unit_price AS DECIMAL(18,4)) AS DECIMAL(29,4)) AS total_amount
  FROM lines
  WHERE customer_id IS NOT NULL AND quantity > 0 AND unit_price > 0 AND isfinite(unit_price)
), dim_country AS (
  SELECT CAST(row_number() OVER (ORDER BY country) AS BIGINT) AS country_id, country AS country_name,
         CAST(count(*) AS BIGINT) AS total_orders, CAST(round(sum(total_amount), 2) AS DECIMAL(18,2)) AS total_revenue
  FROM clean WHERE country IS NOT NULL GROUP BY country)
SELECT c.line_id, d.country_id FROM clean c LEFT JOIN dim_country d ON c.country = d.country_name
