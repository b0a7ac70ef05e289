-- count, mean, min, interpolated quartiles and max of invoice times; mean and quartiles floored to seconds.
WITH v AS (SELECT invoice_datetime AS t, epoch_us(invoice_datetime) AS us FROM invoice_lines WHERE invoice_datetime IS NOT NULL),
s AS (SELECT count(*) AS n, avg(CAST(us AS HUGEINT)) AS mean_us, min(t) AS min_t, max(t) AS max_t,
             quantile_cont(CAST(us AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(us AS DOUBLE), 0.5) AS p50,
             quantile_cont(CAST(us AS DOUBLE), 0.75) AS p75 FROM v)
SELECT 'invoice_datetime' AS column_name, CAST(n AS BIGINT) AS count,
       make_timestamp(CAST(floor(mean_us / 1000000) AS BIGINT) * 1000000) AS mean, min_t AS min,
       make_timestamp(CAST(floor(p25 / 1000000) AS BIGINT) * 1000000) AS p25,
       make_timestamp(CAST(floor(p50 / 1000000) AS BIGINT) * 1000000) AS p50,
       make_timestamp(CAST(floor(p75 / 1000000) AS BIGINT) * 1000000) AS p75, max_t AS max
FROM s
