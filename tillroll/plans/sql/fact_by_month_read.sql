-- Fact rows from December 2010 to November 2011.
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
  FROM clean WHERE country IS NOT NULL GROUP BY country), dim_product AS (
  SELECT CAST(row_number() OVER (ORDER BY stock_code, description) AS BIGINT) AS product_id, stock_code, description,
         CAST(((CAST(sum(unit_price) * 10000 AS HUGEINT) * 2 + 100 * count(*)) // (200 * count(*))) * 0.01 AS DECIMAL(18,2)) AS avg_price,
         CAST(sum(quantity) AS BIGINT) AS total_quantity_sold
  FROM clean WHERE stock_code IS NOT NULL AND description IS NOT NULL GROUP BY stock_code, description),
key_map AS (SELECT stock_code, max(product_id) AS product_id FROM dim_product GROUP BY stock_code),
fact_orders AS (
SELECT CAST(row_number() OVER (ORDER BY c.line_id) AS BIGINT) AS order_line_id, c.invoice_no,
       CAST(year(c.invoice_datetime) * 10000 + month(c.invoice_datetime) * 100 + day(c.invoice_datetime) AS INTEGER) AS date_id,
       c.customer_id, k.product_id, d.country_id, c.quantity,
       CAST(round(c.unit_price, 2) AS DECIMAL(18,2)) AS unit_price, CAST(round(c.total_amount, 2) AS DECIMAL(18,2)) AS total_amount,
       c.invoice_datetime
FROM clean c LEFT JOIN key_map k ON c.stock_code = k.stock_code LEFT JOIN dim_country d ON c.country = d.country_name)
SELECT * FROM fact_orders WHERE invoice_datetime >= TIMESTAMP '2010-12-01' AND invoice_datetime < TIMESTAMP '2011-12-01'
