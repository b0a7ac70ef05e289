-- Recency, frequency and monetary value per customer.
WITH lines AS (SELECT DISTINCT line_id, invoice_no, stock_code, description, quantity, invoice_datetime, unit_price, customer_id, country FROM invoice_lines),
clean AS (
  SELECT line_id, invoice_no, stock_code, description, quantity, invoice_datetime,
         TRY_CAST(unit_price AS DECIMAL(18,4)) AS unit_price, customer_id, country,
         CAST(CAST(quantity AS DECIMAL(10,0)) * TRY_CAST(unit_price AS DECIMAL(18,4)) AS DECIMAL(29,4)) AS total_amount,
         CAST(round(CAST(CAST(quantity AS DECIMAL(10,0)) * TRY_CAST(unit_price AS DECIMAL(18,4)) AS DECIMAL(29,4)), 2) AS DECIMAL(18,2)) AS amount
  FROM lines
  WHERE customer_id IS NOT NULL AND quantity > 0 AND unit_price > 0 AND isfinite(unit_price)
),
per_customer AS (SELECT customer_id, max(CAST(invoice_datetime AS DATE)) AS last_day,
                        CAST(count(DISTINCT invoice_no) AS BIGINT) AS frequency, CAST(sum(amount) AS DECIMAL(28,2)) AS monetary
                 FROM clean GROUP BY customer_id)
SELECT customer_id, CAST(date_diff('day', last_day, (SELECT max(last_day) FROM per_customer)) AS INTEGER) AS recency_days,
       frequency, monetary
FROM per_customer
