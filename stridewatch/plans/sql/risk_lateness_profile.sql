WITH lags AS (
    SELECT customer,
           epoch_us(max(risk_time) OVER (PARTITION BY partition_no ORDER BY record_offset))
               - epoch_us(risk_time) AS lag_us
    FROM valid_events
)
SELECT allowance_s, count(customer) AS late_events, count(DISTINCT customer) AS late_customers,
       count(customer) / (SELECT nullif(count(*), 0) FROM lags) AS late_share
FROM (VALUES (0), (60), (600), (3600), (86400), (604800)) allowances(allowance_s)
LEFT JOIN lags ON lag_us > allowance_s * 1e6
GROUP BY allowance_s
