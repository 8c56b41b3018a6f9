SELECT CAST(date_trunc('week', record_time) AS DATE) AS record_week,
       CASE WHEN wait IS NULL THEN 'never'
            WHEN wait = 0 THEN 'none'
            WHEN wait <= 3600 THEN 'hour'
            WHEN wait <= 86400 THEN 'day'
            WHEN wait <= 604800 THEN 'week'
            ELSE 'longer' END AS wait_class,
       count(*) AS events, count(DISTINCT customer) AS customers,
       avg(wait) AS mean_wait_s, max(wait) AS max_wait_s
FROM (
    SELECT *, if(written < record_time, 0, epoch_us(written) - epoch_us(record_time)) / 1e6 AS wait
    FROM risk_events
    LEFT JOIN (SELECT email, min(record_time) AS written FROM profile_writes GROUP BY ALL)
        ON customer = email
    WHERE customer IS NOT NULL
)
GROUP BY ALL
