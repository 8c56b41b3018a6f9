SELECT email, if(bool_or(list_name = 'zSetEntries'), 'zSetEntries', 'zsetEntries') AS found_in,
       last(birthDay ORDER BY list_name = 'zSetEntries', record_time, partition_no, record_offset, pos)
           AS birthDay,
       count(DISTINCT (partition_no, record_offset)) AS records, min(record_time) AS first_seen
FROM all_entries ANTI JOIN profile_writes USING (email)
WHERE email IS NOT NULL AND birthDay IS NOT NULL
GROUP BY email
