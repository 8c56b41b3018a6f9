SELECT customer, record_time AS last_seen_at, record_time + INTERVAL 14 DAY AS alert_at
FROM (SELECT DISTINCT customer, record_time FROM valid_events)
QUALIFY alert_at < coalesce(
    lead(record_time) OVER (PARTITION BY customer ORDER BY record_time),
    (SELECT max(record_time) FROM risk_topic)
)
