-- Product dimension.
WITH lines AS (SELECT DISTINCT line_id, invoice_no, stock_code, description, quantity, invoice_datetime, unit_price, customer_id, country FROM invoice_lines),
clean AS (
  SELECT line_id, invoice_no, stock_code, description, quantity, invoice_datetime,
         TRY_CAST(unit_price AS DECIMAL(18,4)) AS unit_price, customer_id, country,
         CAST(CAST(quantity AS DECIMAL(10,0)) * TRY_CAST(unit_price AS DECIMAL(18,4)) AS DECIMAL(29,4)) AS total_amount
  FROM lines
  WHERE customer_id IS NOT NULL AND quantity > 0 AND unit_price > 0 AND isfinite(unit_price)
), dim_product AS (
  SELECT CAST(row_number() OVER (ORDER BY stock_code, description) AS BIGINT) AS product_id, stock_code, description,
         CAST(((CAST(sum(unit_price) * 10000 AS HUGEINT) * 2 + 100 * count(*)) // (200 * count(*))) * 0.01 AS DECIMAL(18,2)) AS avg_price,
         CAST(sum(quantity) AS BIGINT) AS total_quantity_sold
  FROM clean WHERE stock_code IS NOT NULL AND description IS NOT NULL GROUP BY stock_code, description),
key_map AS (SELECT stock_code, max(product_id) AS product_id FROM dim_product GROUP BY stock_code)
SELECT * FROM dim_product
