SELECT window_start, birth_year // 10 * 10 AS birth_decade, count(*) AS events,
       avg(score) AS mean_score, max(score) AS max_score
FROM (
    SELECT DISTINCT customer, risk_time, score,
           CAST(CAST(risk_time AS DATE) - unnest([0, 1, 2, 3, 4, 5, 6]) AS TIMESTAMP) AS window_start
    FROM valid_events
)
JOIN birth_years USING (customer)
GROUP BY ALL
