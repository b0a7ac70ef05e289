-- Returned lines with the latest earlier sale to the customer.
WITH lines AS (SELECT DISTINCT line_id, invoice_no, stock_code, description, quantity, invoice_datetime, unit_price, customer_id, country FROM invoice_lines),
clean AS (
  SELECT line_id, invoice_no, stock_code, description, quantity, invoice_datetime,
         TRY_CAST(unit_price AS DECIMAL(18,4)) AS unit_price, customer_id, country,
         CAST(CAST(quantity AS DECIMAL(10,0)) * TRY_CAST(unit_price AS DECIMAL(18,4)) AS DECIMAL(29,4)) AS total_amount
  FROM lines
  WHERE customer_id IS NOT NULL AND quantity > 0 AND unit_price > 0 AND CAST(unit_price AS VARCHAR) <> 'nan'
),
matched AS (
  SELECT r.line_id, c.line_id AS sale_line_id, c.quantity AS sold_units,
         CAST(date_diff('day', CAST(c.invoice_datetime AS DATE), CAST(r.invoice_datetime AS DATE)) AS INTEGER) AS days_since_sale
  FROM lines r JOIN clean c ON c.customer_id = r.customer_id AND c.stock_code = r.stock_code AND c.invoice_datetime <= r.invoice_datetime
  WHERE r.invoice_no LIKE 'C%' AND r.quantity < 0
  QUALIFY row_number() OVER (PARTITION BY r.line_id ORDER BY c.invoice_datetime DESC, c.line_id DESC) = 1
)
SELECT r.line_id, -CAST(r.quantity AS BIGINT) AS returned_units, m.sale_line_id, m.sold_units, m.days_since_sale
FROM lines r LEFT JOIN matched m USING (line_id) WHERE r.invoice_no LIKE 'C%' AND r.quantity < 0
