WITH judged AS (SELECT *, record_time > risk_time + INTERVAL 24 HOUR AS late FROM valid_events)
SELECT date_trunc('hour', risk_time) AS window_start, count(score) AS events,
       avg(score) AS mean_score, min(score) AS min_score, max(score) AS max_score,
       count(*) - count(score) AS late_records
FROM (
    SELECT DISTINCT customer, risk_time, score FROM judged WHERE NOT late
    UNION ALL
    SELECT customer, risk_time, NULL FROM judged WHERE late
)
GROUP BY ALL
