SELECT CAST(floor((year(finished_at) - birth_year) / 5) * 5 AS INTEGER) AS age_band,
       count(*) AS assessments, count(DISTINCT customer) AS customers,
       quantile_cont(duration_s, 0.1) AS p10_s, quantile_cont(duration_s, 0.5) AS p50_s,
       quantile_cont(duration_s, 0.9) AS p90_s
FROM assessments JOIN birth_years USING (customer)
WHERE unbroken
GROUP BY ALL
