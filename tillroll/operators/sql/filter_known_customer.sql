-- Lines naming a customer, one row per line.
SELECT DISTINCT * FROM invoice_lines WHERE customer_id IS NOT NULL
