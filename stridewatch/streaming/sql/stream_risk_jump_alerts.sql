SELECT customer, risk_time, score, lag(risk_time) OVER history AS previous_time,
       lag(score) OVER history AS previous_score, record_time AS alerted_at
FROM (
    SELECT * FROM valid_events
    QUALIFY (risk_time > max(risk_time) OVER (
        PARTITION BY customer ORDER BY record_time, partition_no, record_offset
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )) IS NOT FALSE
)
WINDOW history AS (PARTITION BY customer ORDER BY risk_time)
QUALIFY abs(score - previous_score) >= 10
