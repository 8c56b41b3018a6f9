SELECT request_id, member_rank, set_key, member, score
FROM (
    SELECT *, row_number() OVER (PARTITION BY set_key ORDER BY score, member) - 1 AS member_rank,
           count(*) OVER (PARTITION BY set_key) AS size
    FROM set_adds
    WHERE recency = 1
)
JOIN range_requests USING (set_key)
WHERE member_rank BETWEEN start_rank + if(start_rank < 0, size, 0)
                      AND stop_rank + if(stop_rank < 0, size, 0)
