-- Prices, amounts and revenue totals of 10^16 or more.
WITH lines AS (
  SELECT DISTINCT line_id, customer_id, country, unit_price,
         least(quantity * least(unit_price, 1e16), 1e16) AS amount
  FROM invoice_lines
  WHERE customer_id IS NOT NULL AND quantity > 0 AND unit_price > 0 AND (isfinite(unit_price) OR isinf(unit_price)))
SELECT 'fact_orders' AS table_name, 'unit_price' AS column_name, CAST(line_id AS VARCHAR) AS key_value
FROM lines WHERE unit_price >= 1e16
UNION ALL
SELECT 'fact_orders', 'total_amount', CAST(line_id AS VARCHAR) FROM lines WHERE amount >= 1e16
UNION ALL
SELECT 'dim_customer', 'total_revenue', CAST(customer_id AS VARCHAR) FROM lines GROUP BY customer_id HAVING sum(amount) >= 1e16
UNION ALL
SELECT 'dim_country', 'total_revenue', country FROM lines WHERE country IS NOT NULL GROUP BY country HAVING sum(amount) >= 1e16
