SELECT customer, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS step_count,
       CASE WHEN count(*) < 30 THEN 'abandoned'
            WHEN count(*) = 30 THEN 'complete'
            ELSE 'overrun' END AS outcome
FROM (
    SELECT *,
           sum(if(pause_s > 60, 1, 0)) OVER (PARTITION BY customer ORDER BY ts, step_id) AS attempt
    FROM steps
)
GROUP BY customer, attempt
