WITH members AS (
    SELECT 'change' AS kind, [partition_no, record_offset]::VARCHAR AS id, member FROM all_entries
    UNION ALL
    SELECT 'dump', json_array(set_key, member)::VARCHAR, member FROM set_dump
),
mentions AS (
    SELECT 'risk' AS kind, customer AS name, record_time AS seen_at FROM risk_events
    UNION ALL SELECT 'feed', customer, NULL FROM published_messages
    UNION ALL SELECT 'step', customer, ts FROM step_events
    UNION ALL SELECT 'profile', email, record_time FROM profile_writes
    UNION ALL
    SELECT kind, lower(trim(name, ' ')), NULL
    FROM (
        SELECT kind, id,
               unnest(if(object IS NULL, [member], [object ->> '$.email', object ->> '$.customer'])) AS name
        FROM (SELECT *, CASE WHEN try(json_type(member)) = 'OBJECT' THEN member END AS object FROM members)
    )
    GROUP BY kind, id, lower(trim(name, ' '))
)
SELECT lower(trim(name, ' ')) AS customer, max(seen_at) AS last_seen_at,
       count(*) FILTER (kind = 'risk') AS risk_records, count(*) FILTER (kind = 'feed') AS feed_records,
       count(*) FILTER (kind = 'step') AS step_rows, count(*) FILTER (kind = 'change') AS change_records,
       count(*) FILTER (kind = 'dump') AS dump_members
FROM mentions
GROUP BY customer
HAVING customer <> '' AND last_seen_at < TIMESTAMP '2024-04-01'
