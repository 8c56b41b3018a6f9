WITH progress AS (
    SELECT customer, min(ts) AS first_step,
           customer IN (SELECT customer FROM assessments) AS tested,
           (SELECT finished_at FROM assessments a WHERE a.customer = s.customer AND assessment_no = 4)
               AS fourth,
           (SELECT max(risk_time) FROM readings r WHERE r.customer = s.customer) AS last_reading,
           customer IN (SELECT email FROM profile_writes) AS written
    FROM steps s
    GROUP BY customer
)
SELECT CAST(date_trunc('week', first_step) AS DATE) AS start_week, count(*) AS started,
       count(*) FILTER (tested) AS completed_one, count(fourth) AS completed_four,
       count(*) FILTER (last_reading >= fourth) AS scored,
       count(*) FILTER (last_reading >= fourth AND written) AS graphed,
       avg((epoch_us(fourth) - epoch_us(first_step)) / 86400e6) AS mean_days_to_four
FROM progress
GROUP BY ALL
