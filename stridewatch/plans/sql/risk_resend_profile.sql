SELECT if(score = first_score, 'repeated', 'rescored') AS resend_kind,
       CAST((epoch_us(record_time) - epoch_us(first_time)) // 86400000000 AS INTEGER) AS days_later,
       count(*) AS events, count(DISTINCT customer) AS customers
FROM (
    SELECT *, first(score) OVER sent AS first_score, first(record_time) OVER sent AS first_time
    FROM valid_events
    WINDOW sent AS (PARTITION BY customer, risk_time ORDER BY record_time, partition_no, record_offset)
    QUALIFY row_number() OVER sent > 1
)
GROUP BY ALL
