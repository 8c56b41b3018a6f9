SELECT CAST(record_time AS DATE) AS record_date,
       coalesce(string_split(store_key, ':')[1], '') AS key_family,
       count(*) AS records,
       count(DISTINCT store_key) AS store_keys,
       CAST(coalesce(sum(entry_count), 0) AS BIGINT) AS entries,
       count(email || birthDay) AS profile_writes,
       CAST(coalesce(sum(octet_length(record_value)), 0) AS BIGINT) AS value_bytes
FROM envelopes
GROUP BY ALL
