-- Lines breaking a cleaning or loading rule, with the rules in order.
WITH lines AS (SELECT DISTINCT line_id, customer_id, quantity, unit_price, description, country, invoice_datetime FROM invoice_lines),
flagged AS (
  SELECT line_id, list_filter([
    CASE WHEN customer_id IS NULL THEN 'missing_customer' END,
    CASE WHEN quantity IS NULL OR quantity <= 0 THEN 'bad_quantity' END,
    CASE WHEN unit_price IS NULL OR NOT isfinite(unit_price) OR unit_price <= 0 THEN 'bad_price' END,
    CASE WHEN description IS NULL THEN 'missing_description' END,
    CASE WHEN country IS NULL THEN 'missing_country' END,
    CASE WHEN invoice_datetime IS NULL THEN 'missing_datetime' END,
    CASE WHEN CAST(invoice_datetime AS DATE) < DATE '2009-12-01' OR CAST(invoice_datetime AS DATE) > DATE '2011-12-31' THEN 'outside_calendar' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM lines)
SELECT line_id, reasons FROM flagged WHERE len(reasons) > 0
