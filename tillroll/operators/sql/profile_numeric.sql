-- count, mean, sample deviation, min, interpolated quartiles and max per numeric column.
WITH v AS (
  SELECT 'quantity' AS column_name, CAST(quantity AS DOUBLE) AS x FROM invoice_lines WHERE quantity IS NOT NULL
  UNION ALL SELECT 'unit_price', unit_price FROM invoice_lines WHERE unit_price IS NOT NULL AND isfinite(unit_price)
  UNION ALL SELECT 'customer_id', CAST(customer_id AS DOUBLE) FROM invoice_lines WHERE customer_id IS NOT NULL)
SELECT column_name, CAST(count(x) AS BIGINT) AS count, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max
FROM v GROUP BY column_name
