SELECT customer, birth_year, latest_score, count(*) OVER (PARTITION BY birth_year) AS peers,
       (rank() OVER same_year - 1 + count(*) OVER same_year) / 2 / peers AS peer_percentile,
       (rank() OVER everyone - 1 + count(*) OVER everyone) / 2 / count(*) OVER ()
           AS overall_percentile
FROM (SELECT customer, arg_max(score, risk_time) AS latest_score FROM readings GROUP BY ALL)
JOIN birth_years USING (customer)
WINDOW same_year AS (PARTITION BY birth_year ORDER BY latest_score),
       everyone AS (ORDER BY latest_score)
