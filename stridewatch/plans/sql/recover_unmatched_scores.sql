WITH later_entries AS (
    SELECT email, last(birthYear ORDER BY record_time, partition_no, record_offset, pos) AS birthYear
    FROM entries
    WHERE pos > 0 AND birthDay IS NOT NULL
    GROUP BY ALL
), dumped AS (
    SELECT try(member ->> '$.email') AS email,
           string_split(arg_max(try(member ->> '$.birthDay'), member), '-')[1] AS birthYear
    FROM set_dump
    WHERE set_key = 'Customer' AND try(member ->> '$.birthDay') IS NOT NULL
    GROUP BY ALL
), respelled AS (
    SELECT DISTINCT ON (folded) lower(trim(email, ' ')) AS folded, email, birthYear
    FROM profile_writes
    ORDER BY record_time DESC, partition_no DESC, record_offset DESC
)
SELECT partition_no, record_offset, customer, score,
       CASE WHEN l.email IS NOT NULL THEN 'later_entry'
            WHEN d.email IS NOT NULL THEN 'dump'
            WHEN r.email IS NOT NULL THEN 'folded_email'
            ELSE 'none' END AS found_by,
       coalesce(l.email, d.email, r.email) AS email,
       coalesce(l.birthYear, d.birthYear, r.birthYear) AS birthYear
FROM risk_events
ANTI JOIN profile_writes p ON p.email = customer
LEFT JOIN later_entries l ON l.email = customer
LEFT JOIN dumped d ON d.email = customer
LEFT JOIN respelled r ON r.folded = lower(trim(customer, ' '))
WHERE customer IS NOT NULL
