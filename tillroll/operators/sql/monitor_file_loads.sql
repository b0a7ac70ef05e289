-- Size, losses and revenue of every landed file, against the three before.
WITH lines AS (
  SELECT line_id, source_file, max(loaded_at) AS loaded_at, count(*) AS copies, any_value(quantity) AS quantity, any_value(unit_price) AS price,
         coalesce(bool_and(customer_id IS NOT NULL AND quantity > 0 AND unit_price > 0 AND isfinite(unit_price)), false) AS kept
  FROM invoice_lines GROUP BY line_id, source_file),
files AS (
  SELECT source_file, max(loaded_at) AS loaded_at, count(*) AS lines, CAST(sum(copies) - count(*) AS BIGINT) AS resent_rows,
         count(*) FILTER (WHERE NOT kept) AS removed_lines,
         CAST(coalesce(sum(round(CAST(CAST(quantity AS DECIMAL(10,0)) * TRY_CAST(price AS DECIMAL(18,4)) AS DECIMAL(29,4)), 2)) FILTER (WHERE kept), 0) AS DECIMAL(28,2)) AS revenue
  FROM lines GROUP BY source_file),
earlier AS (
  SELECT *, count(*) OVER w AS n, sum(lines) OVER w AS l, sum(removed_lines) OVER w AS m, sum(revenue) OVER w AS r
  FROM files WINDOW w AS (ORDER BY loaded_at, source_file ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING))
SELECT source_file, loaded_at, lines, resent_rows, removed_lines, revenue,
       CASE WHEN n < 3 THEN [] ELSE list_filter([CASE WHEN 2 * abs(3 * lines - l) > l THEN 'lines' END,
         CASE WHEN 2 * abs(3 * removed_lines - m) > m THEN 'removed_lines' END,
         CASE WHEN 2 * abs(3 * revenue - r) > r THEN 'revenue' END], lambda x: x IS NOT NULL) END AS unusual
FROM earlier
