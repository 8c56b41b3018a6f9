SELECT birth_year, side,
       CAST(row_number() OVER (
           PARTITION BY birth_year, side
           ORDER BY if(side = 'high', -recent_score, recent_score), customer
       ) AS INTEGER) AS place,
       customer, recent_score, last_risk_time
FROM (
    SELECT customer, list_median(arg_max(score, risk_time, 3)) AS recent_score,
           max(risk_time) AS last_risk_time, unnest(['high', 'low']) AS side
    FROM readings
    GROUP BY customer
    HAVING count(*) >= 3
)
JOIN birth_years USING (customer)
QUALIFY place <= 10
