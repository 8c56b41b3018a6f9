SELECT customer, risk_time, score, count(*) OVER baseline AS baseline_readings,
       avg(score) OVER baseline AS baseline_mean, max(score) OVER baseline AS baseline_max,
       score - baseline_mean AS deviation
FROM readings
WINDOW baseline AS (
    PARTITION BY customer ORDER BY risk_time
    RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
)
