-- Groups of distinct lines equal in all eight workbook values.
WITH lines AS (SELECT DISTINCT line_id, invoice_no, stock_code, description, quantity, invoice_datetime, unit_price, customer_id, country FROM invoice_lines)
SELECT min(line_id) AS first_line_id, invoice_no, stock_code, description, quantity, invoice_datetime, unit_price, customer_id, country,
       CAST(count(*) AS BIGINT) AS copies
FROM lines
GROUP BY invoice_no, stock_code, description, quantity, invoice_datetime, unit_price, customer_id, country
HAVING count(*) > 1
