SELECT topic, partition_no, lag(record_offset) OVER offsets + 1 AS first_missing,
       record_offset - 1 AS last_missing, last_missing - first_missing + 1 AS missing_records,
       lag(record_time) OVER offsets AS time_before, record_time AS time_after
FROM (
    SELECT 'change_topic' AS topic, * FROM change_topic
    UNION ALL
    SELECT 'risk_topic', * FROM risk_topic
)
WINDOW offsets AS (PARTITION BY topic, partition_no ORDER BY record_offset)
QUALIFY missing_records > 0
