SELECT request_id, member_rank, set_key, member, score, written_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY set_key ORDER BY score, member) - 1 AS member_rank,
           count(*) OVER (PARTITION BY set_key) AS size
    FROM (
        SELECT set_key, member, coalesce(added.score, set_dump.score) AS score, record_time AS written_at
        FROM (SELECT * FROM set_adds WHERE recency = 1) added FULL JOIN set_dump USING (set_key, member)
    )
)
JOIN range_requests USING (set_key)
WHERE member_rank BETWEEN start_rank + if(start_rank < 0, size, 0)
                      AND stop_rank + if(stop_rank < 0, size, 0)
