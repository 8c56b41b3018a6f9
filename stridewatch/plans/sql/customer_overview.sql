SELECT customer, email IS NOT NULL AS has_profile, customerName,
       CAST(year(birth_date) AS INTEGER) AS birth_year, coalesce(tests, 0) AS assessments,
       last_assessed_at, coalesce(scores, 0) AS readings, mean_score, latest_score, last_risk_time
FROM (SELECT *, email AS customer FROM current_profiles)
FULL JOIN (
    SELECT customer, count(*) FILTER (interval_no = 29) AS tests,
           max(ts) FILTER (interval_no = 29) AS last_assessed_at
    FROM steps
    GROUP BY ALL
) USING (customer)
FULL JOIN (
    SELECT customer, count(*) AS scores, avg(score) AS mean_score,
           arg_max(score, risk_time) AS latest_score, max(risk_time) AS last_risk_time
    FROM readings
    GROUP BY ALL
) USING (customer)
