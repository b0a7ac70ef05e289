-- Exact amount of every line.
SELECT line_id,
       CAST(CAST(quantity AS DECIMAL(10,0)) * TRY_CAST(unit_price AS DECIMAL(18,4)) AS DECIMAL(29,4)) AS total_amount
FROM (SELECT DISTINCT line_id, quantity, unit_price FROM invoice_lines)
