WITH tried AS (
    SELECT *, sign(score - lag(score) OVER history) IS DISTINCT FROM way AS breaks
    FROM (SELECT *, unnest([1, -1]) AS way FROM readings)
    WINDOW history AS (PARTITION BY customer, way ORDER BY risk_time)
)
SELECT customer, min(risk_time) AS started_at, max(risk_time) AS ended_at,
       if(way = 1, 'rising', 'falling') AS direction, count(*) AS readings,
       arg_min(score, risk_time) AS first_score, arg_max(score, risk_time) AS last_score
FROM (
    SELECT *, sum(if(breaks, 1, 0)) OVER (PARTITION BY customer, way ORDER BY risk_time) AS run
    FROM tried
)
GROUP BY customer, way, run
HAVING count(*) >= 4
