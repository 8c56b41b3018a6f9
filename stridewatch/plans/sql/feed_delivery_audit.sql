SELECT customer, score, email, birthYear, count(*) - count(record_time) AS expected,
       count(record_time) AS published,
       CASE WHEN expected = 0 THEN 'unexpected' WHEN published < expected THEN 'missing'
            ELSE 'repeated' END AS status,
       max(record_time) AS last_published_at
FROM (SELECT * FROM published_messages UNION ALL BY NAME SELECT * FROM feed_rows)
GROUP BY customer, score, email, birthYear
HAVING expected <> published
