SELECT coalesce(month, 'all') AS risk_month, coalesce(band, 'all') AS age_band, count(*) AS readings,
       count(DISTINCT customer) AS customers, avg(score) AS mean_score
FROM (
    SELECT *, strftime(risk_time, '%Y-%m') AS month,
           coalesce(
               CAST(CAST(floor((year(risk_time) - birth_year) / 10) * 10 AS INTEGER) AS VARCHAR),
               'unknown'
           ) AS band
    FROM readings LEFT JOIN birth_years USING (customer)
)
GROUP BY CUBE (month, band)
HAVING count(*) > 0
