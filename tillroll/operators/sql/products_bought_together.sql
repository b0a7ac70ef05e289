-- Pairs of products on at least 1% of all invoices.
WITH lines AS (SELECT DISTINCT line_id, invoice_no, stock_code, description, quantity, invoice_datetime, unit_price, customer_id, country FROM invoice_lines),
clean AS (
  SELECT line_id, invoice_no, stock_code, description, quantity, invoice_datetime,
         TRY_CAST(unit_price AS DECIMAL(18,4)) AS unit_price, customer_id, country,
         CAST(CAST(quantity AS DECIMAL(10,0)) * TRY_CAST(unit_price AS DECIMAL(18,4)) AS DECIMAL(29,4)) AS total_amount
  FROM lines
  WHERE customer_id IS NOT NULL AND quantity > 0 AND unit_price > 0 AND CAST(unit_price AS VARCHAR) <> 'nan'
),
items AS (SELECT DISTINCT invoice_no, stock_code FROM clean WHERE invoice_no IS NOT NULL),
total AS (SELECT count(DISTINCT invoice_no) AS n FROM items),
single AS (SELECT stock_code, count(*) AS n FROM items WHERE stock_code IS NOT NULL GROUP BY stock_code),
pairs AS (SELECT a.stock_code, b.stock_code AS other_code, count(*) AS baskets FROM items a JOIN items b USING (invoice_no)
          WHERE a.stock_code <> b.stock_code GROUP BY ALL)
SELECT p.stock_code, p.other_code, p.baskets, p.baskets / a.n AS confidence, p.baskets * total.n / (a.n * b.n) AS lift
FROM pairs p JOIN single a ON a.stock_code = p.stock_code JOIN single b ON b.stock_code = p.other_code CROSS JOIN total
WHERE p.baskets >= 0.01 * total.n
