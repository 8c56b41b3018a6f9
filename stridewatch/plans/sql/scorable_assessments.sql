SELECT customer, assessment_no, started_at, finished_at,
       min(finished_at) OVER (PARTITION BY customer) AS eligible_since
FROM assessments
WHERE assessment_no >= 4
