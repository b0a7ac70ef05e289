-- Active customers per first-purchase month and months since.
WITH lines AS (SELECT DISTINCT line_id, invoice_no, stock_code, description, quantity, invoice_datetime, unit_price, customer_id, country FROM invoice_lines),
clean AS (
  SELECT line_id, invoice_no, stock_code, description, quantity, invoice_datetime,
         TRY_CAST(unit_price AS DECIMAL(18,4)) AS unit_price, customer_id, country,
         CAST(CAST(quantity AS DECIMAL(10,0)) * TRY_CAST(unit_price AS DECIMAL(18,4)) AS DECIMAL(29,4)) AS total_amount,
         CAST(round(CAST(CAST(quantity AS DECIMAL(10,0)) * TRY_CAST(unit_price AS DECIMAL(18,4)) AS DECIMAL(29,4)), 2) AS DECIMAL(18,2)) AS amount
  FROM lines
  WHERE customer_id IS NOT NULL AND quantity > 0 AND unit_price > 0 AND isfinite(unit_price)
),
active AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', invoice_datetime) AS DATE) AS active_month
           FROM clean WHERE invoice_datetime IS NOT NULL),
cohorts AS (SELECT *, min(active_month) OVER (PARTITION BY customer_id) AS cohort_month FROM active)
SELECT cohort_month, CAST(date_diff('month', cohort_month, active_month) AS INTEGER) AS month_offset,
       CAST(count(*) AS BIGINT) AS customers
FROM cohorts GROUP BY ALL
