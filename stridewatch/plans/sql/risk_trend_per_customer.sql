SELECT customer, count(*) AS readings, min(risk_time) AS first_risk_time,
       max(risk_time) AS last_risk_time, 30 * regr_slope(score, day) AS change_per_30_days,
       regr_intercept(score, day) AS fitted_last_score
FROM (
    SELECT *,
           (epoch_us(risk_time) - epoch_us(max(risk_time) OVER (PARTITION BY customer))) / 86400e6
               AS day
    FROM readings
)
GROUP BY customer
HAVING count(*) >= 4 AND max(risk_time) >= min(risk_time) + INTERVAL 7 DAY
