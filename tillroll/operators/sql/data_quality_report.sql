-- Every integrity check as one report.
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
pk AS (
  SELECT 'dim_country' AS table_name, 'country_id' AS column_name, CAST(country_id AS VARCHAR) AS key_value, count(*) AS n FROM dim_country GROUP BY country_id
  UNION ALL SELECT 'dim_customer', 'customer_id', CAST(customer_id AS VARCHAR), count(*) FROM dim_customer GROUP BY customer_id
  UNION ALL SELECT 'dim_product', 'product_id', CAST(product_id AS VARCHAR), count(*) FROM dim_product GROUP BY product_id
  UNION ALL SELECT 'dim_date', 'date_id', CAST(date_id AS VARCHAR), count(*) FROM dim_date GROUP BY date_id
  UNION ALL SELECT 'fact_orders', 'order_line_id', CAST(order_line_id AS VARCHAR), count(*) FROM fact_orders GROUP BY order_line_id),
pk_bad AS (SELECT table_name, column_name, key_value, CAST(n AS BIGINT) AS occurrences FROM pk WHERE key_value IS NULL OR n > 1),
uq AS (SELECT country_name, CAST(count(*) AS BIGINT) AS occurrences FROM dim_country GROUP BY country_name HAVING count(*) > 1),
nn AS (
  SELECT 'dim_product' AS table_name, 'stock_code' AS column_name, count(*) FILTER (WHERE stock_code IS NULL) AS n FROM dim_product
  UNION ALL SELECT 'dim_date', 'full_date', count(*) FILTER (WHERE full_date IS NULL) FROM dim_date
  UNION ALL SELECT 'dim_country', 'country_name', count(*) FILTER (WHERE country_name IS NULL) FROM dim_country
  UNION ALL SELECT 'fact_orders', 'order_line_id', count(*) FILTER (WHERE order_line_id IS NULL) FROM fact_orders
  UNION ALL SELECT 'fact_orders', 'invoice_no', count(*) FILTER (WHERE invoice_no IS NULL) FROM fact_orders
  UNION ALL SELECT 'fact_orders', 'date_id', count(*) FILTER (WHERE date_id IS NULL) FROM fact_orders
  UNION ALL SELECT 'fact_orders', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM fact_orders
  UNION ALL SELECT 'fact_orders', 'product_id', count(*) FILTER (WHERE product_id IS NULL) FROM fact_orders
  UNION ALL SELECT 'fact_orders', 'country_id', count(*) FILTER (WHERE country_id IS NULL) FROM fact_orders
  UNION ALL SELECT 'fact_orders', 'quantity', count(*) FILTER (WHERE quantity IS NULL) FROM fact_orders
  UNION ALL SELECT 'fact_orders', 'unit_price', count(*) FILTER (WHERE unit_price IS NULL) FROM fact_orders
  UNION ALL SELECT 'fact_orders', 'total_amount', count(*) FILTER (WHERE total_amount IS NULL) FROM fact_orders
  UNION ALL SELECT 'fact_orders', 'invoice_datetime', count(*) FILTER (WHERE invoice_datetime IS NULL) FROM fact_orders),
nn_bad AS (SELECT table_name, column_name, CAST(n AS BIGINT) AS nulls FROM nn WHERE n > 0),
fk AS (
  SELECT 'date_id' AS column_name, CAST(f.date_id AS BIGINT) AS key_value, count(*) AS n FROM fact_orders f
    WHERE f.date_id IS NOT NULL AND f.date_id NOT IN (SELECT date_id FROM dim_date) GROUP BY f.date_id
  UNION ALL SELECT 'customer_id', f.customer_id, count(*) FROM fact_orders f
    WHERE f.customer_id IS NOT NULL AND f.customer_id NOT IN (SELECT customer_id FROM dim_customer) GROUP BY f.customer_id
  UNION ALL SELECT 'product_id', f.product_id, count(*) FROM fact_orders f
    WHERE f.product_id IS NOT NULL AND f.product_id NOT IN (SELECT product_id FROM dim_product) GROUP BY f.product_id
  UNION ALL SELECT 'country_id', f.country_id, count(*) FROM fact_orders f
    WHERE f.country_id IS NOT NULL AND f.country_id NOT IN (SELECT country_id FROM dim_country) GROUP BY f.country_id),
fk_bad AS (SELECT column_name, key_value, CAST(n AS BIGINT) AS rows FROM fk),
tb AS (
  SELECT 'dim_customer' AS table_name, 'country_name' AS column_name, CAST(country_name AS VARCHAR) AS value, count(*) AS n FROM dim_customer WHERE length(country_name) > 100 GROUP BY country_name
  UNION ALL SELECT 'dim_country', 'country_name', CAST(country_name AS VARCHAR), count(*) FROM dim_country WHERE length(country_name) > 100 GROUP BY country_name
  UNION ALL SELECT 'dim_product', 'stock_code', CAST(stock_code AS VARCHAR), count(*) FROM dim_product WHERE length(stock_code) > 50 GROUP BY stock_code
  UNION ALL SELECT 'dim_product', 'description', CAST(description AS VARCHAR), count(*) FROM dim_product WHERE length(description) > 500 GROUP BY description
  UNION ALL SELECT 'dim_date', 'month_name', CAST(month_name AS VARCHAR), count(*) FROM dim_date WHERE length(month_name) > 20 GROUP BY month_name
  UNION ALL SELECT 'dim_date', 'day_name', CAST(day_name AS VARCHAR), count(*) FROM dim_date WHERE length(day_name) > 20 GROUP BY day_name
  UNION ALL SELECT 'fact_orders', 'invoice_no', CAST(invoice_no AS VARCHAR), count(*) FROM fact_orders WHERE length(invoice_no) > 50 GROUP BY invoice_no
  UNION ALL SELECT 'fact_orders', 'quantity', CAST(quantity AS VARCHAR), count(*) FROM fact_orders WHERE quantity < -2147483648 OR quantity > 2147483647 GROUP BY quantity
  UNION ALL SELECT 'dim_country', 'total_orders', CAST(total_orders AS VARCHAR), count(*) FROM dim_country WHERE total_orders < -2147483648 OR total_orders > 2147483647 GROUP BY total_orders
  UNION ALL SELECT 'dim_customer', 'total_orders', CAST(total_orders AS VARCHAR), count(*) FROM dim_customer WHERE total_orders < -2147483648 OR total_orders > 2147483647 GROUP BY total_orders
  UNION ALL SELECT 'dim_product', 'total_quantity_sold', CAST(total_quantity_sold AS VARCHAR), count(*) FROM dim_product WHERE total_quantity_sold < -2147483648 OR total_quantity_sold > 2147483647 GROUP BY total_quantity_sold),
tb_bad AS (SELECT table_name, column_name, value, CAST(n AS BIGINT) AS rows FROM tb),
report AS (
  SELECT 'primary_key' AS "check", table_name, column_name, key_value AS detail, occurrences AS violations FROM pk_bad
  UNION ALL SELECT 'unique', 'dim_country', 'country_name', country_name, occurrences FROM uq
  UNION ALL SELECT 'not_null', table_name, column_name, CAST(NULL AS VARCHAR), nulls FROM nn_bad
  UNION ALL SELECT 'foreign_key', 'fact_orders', column_name, CAST(key_value AS VARCHAR), rows FROM fk_bad
  UNION ALL SELECT 'type_bound', table_name, column_name, value, rows FROM tb_bad)
SELECT * FROM report
