-- Lines with a positive, non-NaN price, one row per line.
SELECT DISTINCT * FROM invoice_lines WHERE unit_price > 0 AND isfinite(unit_price)
