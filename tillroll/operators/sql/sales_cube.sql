-- Sales figures at every level of month, country and product.
WITH lines AS (
  SELECT DISTINCT line_id, invoice_no, stock_code, quantity, invoice_datetime, unit_price, customer_id, country FROM invoice_lines),
clean AS (
  SELECT *, CAST(round(CAST(CAST(quantity AS DECIMAL(10,0)) * TRY_CAST(unit_price AS DECIMAL(18,4)) AS DECIMAL(29,4)), 2) AS DECIMAL(28,2)) AS amount
  FROM lines WHERE customer_id IS NOT NULL AND quantity > 0 AND unit_price > 0 AND isfinite(unit_price)),
cells AS (SELECT *, CAST(year(invoice_datetime) * 100 + month(invoice_datetime) AS INTEGER) AS sold_in FROM clean)
SELECT grouping(sold_in) = 0 AS by_month, grouping(country) = 0 AS by_country, grouping(stock_code) = 0 AS by_product,
       sold_in AS month, country AS country_name, stock_code, count(*) AS lines, count(DISTINCT invoice_no) AS orders,
       count(DISTINCT customer_id) AS customers, CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(amount) AS DECIMAL(28,2)) AS revenue
FROM cells GROUP BY CUBE (sold_in, country, stock_code) HAVING count(*) > 0
