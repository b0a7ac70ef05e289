-- Missing values per column; NaN prices count as missing.
SELECT column_name, CAST(position AS INTEGER) AS position, CAST(missing AS BIGINT) AS missing FROM (
  SELECT 'line_id' AS column_name, 1 AS position, count(*) FILTER (WHERE line_id IS NULL) AS missing FROM invoice_lines
  UNION ALL SELECT 'invoice_no', 2, count(*) FILTER (WHERE invoice_no IS NULL) FROM invoice_lines
  UNION ALL SELECT 'stock_code', 3, count(*) FILTER (WHERE stock_code IS NULL) FROM invoice_lines
  UNION ALL SELECT 'description', 4, count(*) FILTER (WHERE description IS NULL) FROM invoice_lines
  UNION ALL SELECT 'quantity', 5, count(*) FILTER (WHERE quantity IS NULL) FROM invoice_lines
  UNION ALL SELECT 'invoice_datetime', 6, count(*) FILTER (WHERE invoice_datetime IS NULL) FROM invoice_lines
  UNION ALL SELECT 'unit_price', 7, count(*) FILTER (WHERE unit_price IS NULL OR NOT isfinite(unit_price)) FROM invoice_lines
  UNION ALL SELECT 'customer_id', 8, count(*) FILTER (WHERE customer_id IS NULL) FROM invoice_lines
  UNION ALL SELECT 'country', 9, count(*) FILTER (WHERE country IS NULL) FROM invoice_lines
  UNION ALL SELECT 'source_file', 10, count(*) FILTER (WHERE source_file IS NULL) FROM invoice_lines
  UNION ALL SELECT 'loaded_at', 11, count(*) FILTER (WHERE loaded_at IS NULL) FROM invoice_lines)
