SELECT email, coalesce(events, 0) AS risk_events, coalesce(writes, 0) AS profile_writes,
       coalesce(years, 0) AS birth_years, coalesce(events * writes, 0) AS feed_rows,
       CASE WHEN writes IS NULL THEN 'no_profile'
            WHEN events IS NULL THEN 'no_scores'
            WHEN years > 1 THEN 'conflicting'
            WHEN writes > 1 THEN 'multiplied'
            ELSE 'clean' END AS status
FROM (SELECT customer AS email, count(*) AS events FROM risk_events GROUP BY ALL)
FULL JOIN (
    SELECT email, count(*) AS writes, count(DISTINCT birthYear) AS years
    FROM profile_writes
    GROUP BY ALL
) USING (email)
WHERE email IS NOT NULL
