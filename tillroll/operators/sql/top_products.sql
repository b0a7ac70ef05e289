-- Ten best-selling stock codes by units.
WITH lines AS (SELECT DISTINCT line_id, invoice_no, stock_code, description, quantity, invoice_datetime, unit_price, customer_id, country FROM invoice_lines),
clean AS (
  SELECT line_id, invoice_no, stock_code, description, quantity, invoice_datetime,
         TRY_CAST(unit_price AS DECIMAL(18,4)) AS unit_price, customer_id, country,
         CAST(CAST(quantity AS DECIMAL(10,0)) * TRY_CAST(unit_price AS DECIMAL(18,4)) AS DECIMAL(29,4)) AS total_amount,
         CAST(round(CAST(CAST(quantity AS DECIMAL(10,0)) * TRY_CAST(unit_price AS DECIMAL(18,4)) AS DECIMAL(29,4)), 2) AS DECIMAL(18,2)) AS amount
  FROM lines
  WHERE customer_id IS NOT NULL AND quantity > 0 AND unit_price > 0 AND isfinite(unit_price)
),
per_code AS (SELECT stock_code, max(description) AS description, CAST(sum(quantity) AS BIGINT) AS units,
                    CAST(sum(amount) AS DECIMAL(28,2)) AS revenue FROM clean GROUP BY stock_code)
SELECT CAST(row_number() OVER (ORDER BY units DESC, stock_code ASC NULLS FIRST) AS INTEGER) AS rank, stock_code, description, units, revenue
FROM per_code ORDER BY units DESC, stock_code ASC NULLS FIRST LIMIT 10
