SELECT a.customer, assessment_no, finished_at,
       CASE WHEN assessment_no >= 4 THEN if(count(risk_time) > 0, 'scored', 'missing')
            ELSE if(count(risk_time) > 0, 'early', 'not_due') END AS status,
       min(risk_time) AS risk_time, arg_min(score, risk_time) AS score
FROM assessments a
LEFT JOIN readings r
    ON r.customer = a.customer AND risk_time BETWEEN finished_at AND finished_at + INTERVAL 60 SECOND
GROUP BY a.customer, assessment_no, finished_at
