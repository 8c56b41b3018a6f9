SELECT customer, assessment_no, CAST(count(*) AS INTEGER) AS step_count, min(ts) AS started_at,
       max(ts) AS last_step_at,
       CASE WHEN count(*) < 30 THEN 'open'
            WHEN assessment_no < 4 THEN 'completed'
            ELSE 'scorable' END AS status
FROM steps
GROUP BY customer, assessment_no
