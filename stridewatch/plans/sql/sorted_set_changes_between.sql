SELECT set_key, member, if(old_score IS NULL, 'added', 'rescored') AS change_kind, old_score, new_score
FROM (
    SELECT set_key, member,
           arg_min(score, recency) FILTER (record_time < TIMESTAMP '2024-03-01') AS old_score,
           arg_min(score, recency) FILTER (record_time < TIMESTAMP '2024-05-01') AS new_score
    FROM set_adds
    GROUP BY ALL
)
WHERE old_score IS DISTINCT FROM new_score
