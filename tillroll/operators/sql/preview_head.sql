-- The first five lines by line_id.
SELECT * FROM (SELECT DISTINCT * FROM invoice_lines) ORDER BY line_id LIMIT 5
