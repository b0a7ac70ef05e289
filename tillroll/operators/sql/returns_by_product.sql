-- Returned against sold units per stock code.
WITH lines AS (SELECT DISTINCT line_id, invoice_no, stock_code, quantity FROM invoice_lines),
flags AS (SELECT *, coalesce(starts_with(invoice_no, 'C'), false) AS cancel FROM lines),
per_code AS (
  SELECT stock_code,
         CAST(-sum(quantity) FILTER (WHERE cancel AND quantity < 0) AS BIGINT) AS returned_units,
         CAST(count(*) FILTER (WHERE cancel AND quantity < 0) AS BIGINT) AS return_lines,
         CAST(coalesce(sum(quantity) FILTER (WHERE NOT cancel AND quantity > 0), 0) AS BIGINT) AS sold_units
  FROM flags GROUP BY stock_code)
SELECT *, CASE WHEN sold_units <> 0 THEN CAST(returned_units AS DOUBLE) / sold_units END AS return_rate
FROM per_code WHERE return_lines > 0
