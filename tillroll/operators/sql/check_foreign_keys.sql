-- Fact keys missing from their dimension.
WITH lines AS (SELECT DISTINCT line_id, invoice_no, stock_code, description, quantity, invoice_datetime, unit_price, customer_id, country FROM invoice_lines),
clean AS (
  SELECT line_id, invoice_no, stock_code, description, quantity, invoice_datetime,
         TRY_CAST(unit_price AS DECIMAL(18,4)) AS unit_price, customer_id, country,
         CAST(CAST(quantity AS DECIMAL(10,0)) * TRY_CAST(unit_price AS DECIMAL(18,4)) AS DECIMAL(29,4)) AS total_amount
  FROM lines
  WHERE customer_id IS NOT NULL AND quantity > 0 AND unit_price > 0 AND isfinite(unit_price)
),
amounts AS (SELECT *, CAST(round(total_amount, 2) AS DECIMAL(18,2)) AS amount FROM clean),
dim_country AS (
  SELECT CAST(row_number() OVER (ORDER BY country) AS BIGINT) AS country_id, country AS country_name,
         CAST(count(*) AS BIGINT) AS total_orders, CAST(round(sum(total_amount), 2) AS DECIMAL(18,2)) AS total_revenue
  FROM clean WHERE country IS NOT NULL GROUP BY country),
dim_customer AS (
  SELECT customer_id, arg_min(country, line_id) FILTER (WHERE country IS NOT NULL) AS country_name,
         min(CAST(invoice_datetime AS DATE)) AS first_purchase_date, max(CAST(invoice_datetime AS DATE)) AS last_purchase_date,
         CAST(count(*) AS BIGINT) AS total_orders, CAST(round(sum(total_amount), 2) AS DECIMAL(18,2)) AS total_revenue
  FROM clean GROUP BY customer_id),
dim_product AS (
  SELECT CAST(row_number() OVER (ORDER BY stock_code, description) AS BIGINT) AS product_id, stock_code, description,
         CAST(((CAST(sum(unit_price) * 10000 AS HUGEINT) * 2 + 100 * count(*)) // (200 * count(*))) * 0.01 AS DECIMAL(18,2)) AS avg_price,
         CAST(sum(quantity) AS BIGINT) AS total_quantity_sold
  FROM clean WHERE stock_code IS NOT NULL AND description IS NOT NULL GROUP BY stock_code, description),
key_map AS (SELECT stock_code, max(product_id) AS product_id FROM dim_product GROUP BY stock_code),
dim_date AS (
  SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_id, CAST(d AS DATE) AS full_date,
         CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter, CAST(month(d) AS INTEGER) AS month,
         monthname(d) AS month_name, CAST(day(d) AS INTEGER) AS day, CAST(isodow(d) - 1 AS INTEGER) AS day_of_week,
         dayname(d) AS day_name, isodow(d) >= 6 AS is_weekend
  FROM range(TIMESTAMP '2009-12-01', TIMESTAMP '2012-01-01', INTERVAL 1 DAY) t(d)),
fact_orders AS (
  SELECT CAST(row_number() OVER (ORDER BY c.line_id) AS BIGINT) AS order_line_id, c.invoice_no,
         CAST(year(c.invoice_datetime) * 10000 + month(c.invoice_datetime) * 100 + day(c.invoice_datetime) AS INTEGER) AS date_id,
         c.customer_id, k.product_id, d.country_id, c.quantity,
         CAST(round(c.unit_price, 2) AS DECIMAL(18,2)) AS unit_price, CAST(round(c.total_amount, 2) AS DECIMAL(18,2)) AS total_amount,
         c.invoice_datetime
  FROM clean c LEFT JOIN key_map k ON c.stock_code = k.stock_code LEFT JOIN dim_country d ON c.country = d.country_name),
fk AS (
  SELECT 'date_id' AS column_name, CAST(f.date_id AS BIGINT) AS key_value, count(*) AS n FROM fact_orders f
    WHERE f.date_id IS NOT NULL AND f.date_id NOT IN (SELECT date_id FROM dim_date) GROUP BY f.date_id
  UNION ALL SELECT 'customer_id', f.customer_id, count(*) FROM fact_orders f
    WHERE f.customer_id IS NOT NULL AND f.customer_id NOT IN (SELECT customer_id FROM dim_customer) GROUP BY f.customer_id
  UNION ALL SELECT 'product_id', f.product_id, count(*) FROM fact_orders f
    WHERE f.product_id IS NOT NULL AND f.product_id NOT IN (SELECT product_id FROM dim_product) GROUP BY f.product_id
  UNION ALL SELECT 'country_id', f.country_id, count(*) FROM fact_orders f
    WHERE f.country_id IS NOT NULL AND f.country_id NOT IN (SELECT country_id FROM dim_country) GROUP BY f.country_id),
fk_bad AS (SELECT column_name, key_value, CAST(n AS BIGINT) AS rows FROM fk)
SELECT * FROM fk_bad
