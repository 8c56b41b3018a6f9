SELECT topic, partition_no, CAST(record_time AS DATE) AS record_date, count(*) AS records,
       count(*) - count(record_value) AS null_values,
       CAST(coalesce(sum(octet_length(record_value)), 0) AS BIGINT) AS value_bytes,
       min(record_offset) AS first_offset, max(record_offset) AS last_offset
FROM (
    SELECT 'change_topic' AS topic, * FROM change_topic
    UNION ALL
    SELECT 'risk_topic', * FROM risk_topic
)
GROUP BY ALL
