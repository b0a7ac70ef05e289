-- Why each cleaned line is set aside, or its ids in the written fact.
WITH lines AS (SELECT DISTINCT line_id, invoice_no, stock_code, description, quantity, invoice_datetime, unit_price, customer_id, country FROM invoice_lines),
clean AS (
  SELECT line_id, invoice_no, stock_code, description, quantity, invoice_datetime,
         TRY_CAST(unit_price AS DECIMAL(18,4)) AS unit_price, customer_id, country,
         CAST(CAST(quantity AS DECIMAL(10,0)) * TRY_CAST(unit_price AS DECIMAL(18,4)) AS DECIMAL(29,4)) AS total_amount
  FROM lines
  WHERE customer_id IS NOT NULL AND quantity > 0 AND unit_price > 0 AND CAST(unit_price AS VARCHAR) <> 'nan'
),
judged AS (
  SELECT *, list_filter([
    CASE WHEN invoice_no IS NULL OR stock_code IS NULL OR country IS NULL OR invoice_datetime IS NULL THEN 'missing' END,
    CASE WHEN CAST(invoice_datetime AS DATE) NOT BETWEEN DATE '2009-12-01' AND DATE '2011-12-31' THEN 'calendar' END,
    CASE WHEN length(invoice_no) > 50 OR length(stock_code) > 50 OR length(description) > 500 OR length(country) > 100 THEN 'length' END,
    CASE WHEN unit_price IS NULL OR round(total_amount, 2) >= 10000000000000000 THEN 'money' END], lambda x: x IS NOT NULL) AS found
  FROM clean),
described AS (SELECT DISTINCT stock_code FROM judged WHERE len(found) = 0 AND description IS NOT NULL),
final AS (SELECT j.*, CASE WHEN len(found) = 0 AND d.stock_code IS NULL THEN ['product'] ELSE found END AS reasons
          FROM judged j LEFT JOIN described d ON d.stock_code = j.stock_code),
loaded AS (SELECT * FROM final WHERE len(reasons) = 0),
products AS (SELECT stock_code, description, row_number() OVER (ORDER BY stock_code, description) AS product_id
             FROM loaded WHERE description IS NOT NULL GROUP BY stock_code, description),
codes AS (SELECT stock_code, max(product_id) AS product_id FROM products GROUP BY stock_code),
countries AS (SELECT country, row_number() OVER (ORDER BY country) AS country_id FROM loaded GROUP BY country),
numbered AS (SELECT line_id, row_number() OVER (ORDER BY line_id) AS order_line_id, stock_code, country FROM loaded)
SELECT f.line_id, f.reasons, n.order_line_id, k.product_id, c.country_id
FROM final f LEFT JOIN numbered n USING (line_id) LEFT JOIN codes k ON k.stock_code = n.stock_code LEFT JOIN countries c ON c.country = n.country
