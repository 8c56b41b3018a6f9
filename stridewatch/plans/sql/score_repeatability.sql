SELECT birth_year // 10 * 10 AS birth_decade, count(*) AS retests,
       count(DISTINCT customer) AS customers, median(difference) AS median_difference,
       quantile_cont(difference, 0.95) AS p95_difference
FROM (
    SELECT customer, abs(score - lag(score) OVER history) AS difference
    FROM readings
    WINDOW history AS (PARTITION BY customer ORDER BY risk_time)
    QUALIFY risk_time <= lag(risk_time) OVER history + INTERVAL 7 DAY
)
JOIN birth_years USING (customer)
GROUP BY ALL
