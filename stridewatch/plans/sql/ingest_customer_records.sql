SELECT partition_no, record_offset, customerName, email, phone, birthDay,
       coalesce(replace(customerName, ' ', '') <> '', false) AS name_ok,
       len(string_split(email, '@')) = 2 AND email LIKE '_%@%_'
           AND NOT regexp_matches(email, '[ \t\r\n]') AS email_ok,
       coalesce(phone = phone_number, false) AS phone_ok,
       birth_date
FROM profile_writes
