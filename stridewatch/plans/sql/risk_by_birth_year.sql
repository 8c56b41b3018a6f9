SELECT birth_year, count(DISTINCT customer) AS customers, count(*) AS readings,
       avg(score) AS mean_score, min(score) AS min_score, max(score) AS max_score,
       stddev_samp(score) AS sd_score, median(score) AS median_score,
       sum(score / own_readings) / count(DISTINCT customer) AS mean_of_customers
FROM (SELECT *, count(*) OVER (PARTITION BY customer) AS own_readings FROM readings)
JOIN birth_years USING (customer)
GROUP BY birth_year
