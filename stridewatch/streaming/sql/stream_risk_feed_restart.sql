SELECT CASE WHEN greatest(event_time, profile_time) < TIMESTAMP '2024-03-01' THEN 1
            WHEN greatest(event_time, profile_time) < TIMESTAMP '2024-05-01' THEN 2
            ELSE 3 END AS run_no,
       customer, score, email, birthYear
FROM feed_rows
