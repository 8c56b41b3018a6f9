SELECT email, customerName, phone, birthDay, birthYear,
       min(record_time) OVER (PARTITION BY email) AS first_written_at,
       record_time AS last_written_at, count(*) OVER (PARTITION BY email) AS writes
FROM profile_writes
QUALIFY recency = 1
