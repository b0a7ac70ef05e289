-- Row count, column count and names of the raw lines.
SELECT CAST(count(*) AS BIGINT) AS row_count, 11 AS column_count,
       ['line_id', 'invoice_no', 'stock_code', 'description', 'quantity', 'invoice_datetime', 'unit_price',
        'customer_id', 'country', 'source_file', 'loaded_at'] AS column_names
FROM invoice_lines
