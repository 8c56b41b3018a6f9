-- The terms of this package in DuckDB's dialect, which every query's SQL builds on.
-- It states results as directly as possible, without regard to scale, and the tests compare the
-- Spark jobs with it.
WITH RECURSIVE
change_records AS (
    SELECT *, CASE WHEN try(json_type(text)) = 'OBJECT' THEN text END AS envelope
    FROM (SELECT *, decode(record_value, 'replace') AS text FROM change_topic)
),
listed_entries AS (
    SELECT record_time, partition_no, record_offset, key, list_name,
           CAST(generate_subscripts(items, 1) - 1 AS INTEGER) AS pos,
           unnest(items) ->> '$.element' AS element,
           unnest(items) ->> '$.score' AS score_text
    FROM (
        SELECT *, envelope ->> '$.key' AS key, 'zSetEntries' AS list_name,
               json_extract(envelope, '$.zSetEntries[*]') AS items
        FROM change_records
        UNION ALL
        SELECT *, envelope ->> '$.key', 'zsetEntries', json_extract(envelope, '$.zsetEntries[*]')
        FROM change_records
    )
),
base64_texts AS (
    SELECT encoded,
           decode(try(from_base64(bare || repeat('=', (4 - length(bare) % 4) % 4))), 'replace')
               AS decoded
    FROM (
        SELECT encoded, regexp_replace(encoded, '\s', '', 'g') AS bare
        FROM (
            SELECT element AS encoded FROM listed_entries
            UNION SELECT envelope ->> '$.key' FROM change_records
            UNION SELECT envelope ->> '$.value' FROM change_records
        )
    )
    WHERE regexp_full_match(bare, '([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}(==)?|[A-Za-z0-9+/]{3}=?)?')
),
all_entries AS (
    SELECT e.*, k.decoded AS set_key, m.decoded AS member,
           CASE WHEN regexp_full_match(score_text, '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                 AND isfinite(try_cast(score_text AS DOUBLE))
                THEN try_cast(score_text AS DOUBLE) END AS score,
           CASE WHEN try(json_type(m.decoded)) = 'OBJECT' THEN m.decoded END AS person,
           person ->> '$.customerName' AS customerName, person ->> '$.email' AS email,
           person ->> '$.phone' AS phone, person ->> '$.birthDay' AS birthDay,
           string_split(birthDay, '-')[1] AS birthYear
    FROM listed_entries e
    LEFT JOIN base64_texts k ON k.encoded = e.key
    LEFT JOIN base64_texts m ON m.encoded = e.element
),
entries AS (SELECT * FROM all_entries WHERE list_name = 'zSetEntries'),
envelopes AS (
    SELECT r.*, envelope ->> '$.key' AS key, envelope ->> '$.value' AS value,
           envelope ->> '$.expiredType' AS expiredType, envelope ->> '$.expiredValue' AS expiredValue,
           envelope ->> '$.existType' AS existType, envelope ->> '$.ch' AS ch,
           CASE WHEN json_type(envelope, '$.incr') = 'BOOLEAN'
                THEN (envelope ->> '$.incr') = 'true' END AS incr,
           CASE WHEN json_type(envelope, '$.zSetEntries') = 'ARRAY'
                THEN CAST(json_array_length(envelope, '$.zSetEntries') AS INTEGER) END AS entry_count,
           k.decoded AS store_key, v.decoded AS plain_value,
           e.element, e.member, e.person, e.customerName, e.email, e.phone, e.birthDay
    FROM change_records r
    LEFT JOIN base64_texts k ON k.encoded = (envelope ->> '$.key')
    LEFT JOIN base64_texts v ON v.encoded = (envelope ->> '$.value')
    LEFT JOIN (SELECT * FROM entries WHERE pos = 0) e USING (partition_no, record_offset)
),
set_adds AS (
    SELECT *, row_number() OVER (
               PARTITION BY set_key, member
               ORDER BY record_time DESC, partition_no DESC, record_offset DESC, pos DESC
           ) AS recency
    FROM entries
    WHERE set_key IS NOT NULL AND member IS NOT NULL AND score IS NOT NULL
),
profile_writes AS (
    SELECT *,
           CASE WHEN regexp_full_match(birthDay, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 AND try_cast(birthDay AS DATE) BETWEEN DATE '1900-01-02' AND record_time
                THEN try_cast(birthDay AS DATE) END AS birth_date,
           nullif(
               CASE WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) = 10
                    THEN regexp_replace(phone, '[^0-9]', '', 'g') END,
               '0000000000'
           ) AS phone_number,
           row_number() OVER (
               PARTITION BY email ORDER BY record_time DESC, partition_no DESC, record_offset DESC
           ) AS recency
    FROM entries
    WHERE pos = 0 AND email IS NOT NULL AND birthDay IS NOT NULL
),
current_profiles AS (SELECT * FROM profile_writes WHERE recency = 1),
birth_years AS (
    SELECT email AS customer, CAST(year(birth_date) AS INTEGER) AS birth_year
    FROM current_profiles
    WHERE birth_date IS NOT NULL
),
risk_events AS (
    SELECT *, CASE WHEN try(json_type(text)) = 'OBJECT' THEN text END AS event,
           event ->> '$.customer' AS customer, event ->> '$.score' AS score,
           event ->> '$.riskDate' AS riskDate,
           CASE WHEN regexp_full_match(score, '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                 AND isfinite(try_cast(score AS DOUBLE))
                THEN try_cast(score AS DOUBLE) END AS number,
           CASE WHEN regexp_full_match(
                        riskDate, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}Z')
                THEN try_cast(rtrim(riskDate, 'Z') AS TIMESTAMP) END AS risk_time
    FROM (SELECT *, decode(record_value, 'replace') AS text FROM risk_topic)
),
valid_events AS (
    SELECT record_time, partition_no, record_offset, customer, risk_time, number AS score
    FROM risk_events
    WHERE customer <> '' AND number IS NOT NULL AND risk_time IS NOT NULL
),
readings AS (
    SELECT customer, risk_time, last(score ORDER BY record_time, partition_no, record_offset) AS score
    FROM valid_events
    GROUP BY ALL
),
feed_rows AS (
    SELECT customer, e.score, email, birthYear, number,
           e.record_time AS event_time, p.record_time AS profile_time
    FROM risk_events e JOIN profile_writes p ON customer = email
),
published_messages AS (
    SELECT record_time, message ->> '$.customer' AS customer, message ->> '$.score' AS score,
           message ->> '$.email' AS email, message ->> '$.birthYear' AS birthYear
    FROM (
        SELECT record_time, CASE WHEN try(json_type(text)) = 'OBJECT' THEN text END AS message
        FROM (SELECT *, decode(record_value, 'replace') AS text FROM feed_topic)
    )
),
steps AS (
    SELECT *, (row_number() OVER walk - 1) // 30 + 1 AS assessment_no,
           (row_number() OVER walk - 1) % 30 AS interval_no,
           (epoch_us(ts) - epoch_us(lag(ts) OVER walk)) / 1e6 AS pause_s
    FROM (SELECT DISTINCT * FROM step_events WHERE customer IS NOT NULL AND ts IS NOT NULL)
    WINDOW walk AS (PARTITION BY customer ORDER BY ts, step_id)
),
assessments AS (
    SELECT customer, assessment_no, min(ts) AS started_at, max(ts) AS finished_at,
           (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS duration_s,
           duration_s > 0 AND max(pause_s) FILTER (interval_no > 0) <= 60 AS unbroken
    FROM steps
    GROUP BY customer, assessment_no
    HAVING count(*) = 30
)
