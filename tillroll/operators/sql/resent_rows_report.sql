-- line_ids delivered in more than one row.
SELECT line_id, CAST(count(*) AS BIGINT) AS copies, min(source_file) AS source_file
FROM invoice_lines GROUP BY line_id HAVING count(*) > 1
