SELECT set_key, member, arg_min(score, recency) AS score, max(record_time) AS written_at,
       count(*) AS adds
FROM set_adds
GROUP BY ALL
