-- Dense ids of distinct stock codes in binary order.
SELECT stock_code, CAST(row_number() OVER (ORDER BY stock_code) AS BIGINT) AS key_id
FROM (SELECT DISTINCT stock_code FROM invoice_lines WHERE stock_code IS NOT NULL)
