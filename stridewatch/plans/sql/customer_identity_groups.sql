WITH RECURSIVE links AS (
    SELECT a.email AS one, b.email AS other
    FROM profile_writes a JOIN profile_writes b USING (phone_number)
    UNION
    SELECT a.email, b.email
    FROM profile_writes a
    JOIN profile_writes b ON lower(trim(a.email, ' ')) = lower(trim(b.email, ' '))
), reached AS (
    SELECT one AS email, other FROM links
    UNION
    SELECT email, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT email, min(other) AS group_email, count(*) AS group_size FROM reached GROUP BY email
