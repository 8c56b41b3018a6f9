SELECT customer, shifted_at, readings_before, readings_after, mean_before, mean_after, explained
FROM (
    SELECT *
    FROM (
        SELECT customer, risk_time AS shifted_at,
               count(*) OVER earlier AS readings_before, count(*) OVER onwards AS readings_after,
               avg(score) OVER earlier AS mean_before, avg(score) OVER onwards AS mean_after,
               pow(mean_after - mean_before, 2) * readings_before * readings_after
                   / pow(readings_before + readings_after, 2)
                   / nullif(var_pop(score) OVER (PARTITION BY customer), 0) AS explained
        FROM readings
        WINDOW earlier AS (
            PARTITION BY customer ORDER BY risk_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ), onwards AS (
            PARTITION BY customer ORDER BY risk_time ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING
        )
    )
    WHERE least(readings_before, readings_after) >= 4 AND round(explained, 9) >= 0.5
    QUALIFY row_number() OVER (PARTITION BY customer ORDER BY round(explained, 9) DESC, shifted_at) = 1
)
JOIN (
    SELECT customer, regr_r2(score, place) AS explained_by_line, arg_max(score, place, 2) AS last_scores
    FROM (SELECT *, row_number() OVER (PARTITION BY customer ORDER BY risk_time) AS place FROM readings)
    GROUP BY customer
) USING (customer)
WHERE round(explained, 9) > round(explained_by_line, 9)
  AND abs(last_scores[1] - mean_after) < abs(last_scores[1] - mean_before)
  AND abs(last_scores[2] - mean_after) < abs(last_scores[2] - mean_before)
