-- Lines with a positive quantity, one row per line.
SELECT DISTINCT * FROM invoice_lines WHERE quantity > 0
