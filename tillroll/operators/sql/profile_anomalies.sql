-- Independent anomaly counts over every delivered row.
SELECT CAST(count(*) FILTER (WHERE quantity < 0) AS BIGINT) AS returns,
       CAST(count(*) FILTER (WHERE unit_price = 0) AS BIGINT) AS zero_price,
       CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS missing_customer
FROM invoice_lines
