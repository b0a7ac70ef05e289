-- Stock codes with two or more distinct descriptions.
SELECT stock_code, CAST(count(*) AS BIGINT) AS variants, list_sort(list(description)) AS descriptions
FROM (SELECT DISTINCT stock_code, description FROM invoice_lines WHERE stock_code IS NOT NULL AND description IS NOT NULL)
GROUP BY stock_code HAVING count(*) > 1
