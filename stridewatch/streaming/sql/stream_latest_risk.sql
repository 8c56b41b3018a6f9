SELECT customer, risk_time, score, lag(risk_time) OVER history AS previous_time,
       lag(score) OVER history AS previous_score
FROM readings
WINDOW history AS (PARTITION BY customer ORDER BY risk_time)
QUALIFY lead(risk_time) OVER history IS NULL
