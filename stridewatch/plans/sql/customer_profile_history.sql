SELECT email, row_number() OVER versions AS version_no, customerName, phone, birthDay,
       record_time AS valid_from, lead(record_time) OVER versions AS valid_to
FROM (
    SELECT * FROM profile_writes
    QUALIFY [customerName, phone, birthDay] IS DISTINCT FROM
            lag([customerName, phone, birthDay]) OVER (PARTITION BY email ORDER BY recency DESC)
)
WINDOW versions AS (PARTITION BY email ORDER BY recency DESC)
