-- Late lines per file and invoice month.
WITH lines AS (SELECT DISTINCT line_id, source_file, invoice_datetime, loaded_at AT TIME ZONE 'UTC' AS loaded_utc
               FROM invoice_lines WHERE invoice_datetime IS NOT NULL),
late AS (SELECT * FROM lines
         WHERE loaded_utc >= date_trunc('month', invoice_datetime) + INTERVAL 1 MONTH + INTERVAL 7 DAY)
SELECT source_file, CAST(year(invoice_datetime) AS INTEGER) AS year, CAST(month(invoice_datetime) AS INTEGER) AS month,
       CAST(count(*) AS BIGINT) AS late_lines,
       CAST(max(floor(epoch(loaded_utc - invoice_datetime) / 86400)) AS INTEGER) AS max_delay_days
FROM late GROUP BY ALL
