SELECT partition_no, record_offset,
       CASE WHEN envelope IS NULL THEN 'unreadable'
            WHEN coalesce(entry_count, 0) = 0 THEN 'no_entries'
            WHEN member IS NULL THEN 'bad_element'
            WHEN person IS NULL THEN 'not_object'
            WHEN email IS NULL THEN 'no_email'
            ELSE 'no_birthday' END AS reason,
       store_key IS NOT DISTINCT FROM 'Customer' AS customer_key
FROM envelopes
WHERE email IS NULL OR birthDay IS NULL
