-- Daily sales per product and country.
WITH lines AS (SELECT DISTINCT line_id, invoice_no, stock_code, description, quantity, invoice_datetime, unit_price, customer_id, country FROM invoice_lines),
clean AS (
  SELECT line_id, invoice_no, stock_code, description, quantity, invoice_datetime,
         TRY_CAST(unit_price AS DECIMAL(18,4)) AS unit_price, customer_id, country,
         CAST(CAST(quantity AS DECIMAL(10,0)) * TRY_CAST(unit_price AS DECIMAL(18,4)) AS DECIMAL(29,4)) AS total_amount
  FROM lines
  WHERE customer_id IS NOT NULL AND quantity > 0 AND unit_price > 0 AND CAST(unit_price AS VARCHAR) <> 'nan'
)
SELECT CAST(invoice_datetime AS DATE) AS sale_date, upper(trim(stock_code)) AS stock_code, trim(country) AS country,
       count(*) AS lines, count(DISTINCT invoice_no) AS orders, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(round(total_amount, 2)) AS DECIMAL(28,2)) AS revenue
FROM clean GROUP BY 1, 2, 3
