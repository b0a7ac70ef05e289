-- Country with the most revenue and its share.
WITH lines AS (SELECT DISTINCT line_id, invoice_no, stock_code, description, quantity, invoice_datetime, unit_price, customer_id, country FROM invoice_lines),
clean AS (
  SELECT line_id, invoice_no, stock_code, description, quantity, invoice_datetime,
         TRY_CAST(unit_price AS DECIMAL(18,4)) AS unit_price, customer_id, country,
         CAST(CAST(quantity AS DECIMAL(10,0)) * TRY_CAST(unit_price AS DECIMAL(18,4)) AS DECIMAL(29,4)) AS total_amount,
         CAST(round(CAST(CAST(quantity AS DECIMAL(10,0)) * TRY_CAST(unit_price AS DECIMAL(18,4)) AS DECIMAL(29,4)), 2) AS DECIMAL(18,2)) AS amount
  FROM lines
  WHERE customer_id IS NOT NULL AND quantity > 0 AND unit_price > 0 AND isfinite(unit_price)
), by_country AS (SELECT country AS country_name, CAST(sum(amount) AS DECIMAL(28,2)) AS revenue FROM clean WHERE country IS NOT NULL GROUP BY country),
shares AS (SELECT country_name, revenue, sum(revenue) OVER () AS total FROM by_country)
SELECT country_name, revenue,
       CAST(((CAST(revenue * 100 AS HUGEINT) * 20000 + CAST(total * 100 AS HUGEINT)) // (2 * CAST(total * 100 AS HUGEINT))) * 0.01 AS DECIMAL(5,2)) AS share_pct
FROM shares ORDER BY revenue DESC, country_name LIMIT 1
