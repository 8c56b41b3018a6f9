WITH weeks AS (
    SELECT *, min(week) OVER (PARTITION BY customer) AS cohort_week, max(week) OVER () AS last_week
    FROM (
        SELECT DISTINCT customer, CAST(date_trunc('week', risk_time) AS DATE) AS week
        FROM valid_events
    )
), calendar AS (
    SELECT cohort_week, count(DISTINCT customer) AS cohort_size,
           CAST(unnest(range((max(last_week) - cohort_week) // 7 + 1)) AS INTEGER) AS weeks_since
    FROM weeks
    GROUP BY cohort_week
)
SELECT c.cohort_week, weeks_since, cohort_size, count(customer) AS active_customers,
       count(customer) / cohort_size AS retained_share
FROM calendar c
LEFT JOIN weeks w ON w.cohort_week = c.cohort_week AND week = c.cohort_week + 7 * weeks_since
GROUP BY c.cohort_week, weeks_since, cohort_size
