SELECT try_cast(birthYear AS INTEGER) AS birth_year, number AS score, count(*) AS points,
       count(DISTINCT customer) AS customers
FROM feed_rows
WHERE regexp_full_match(birthYear, '[0-9]{4}') AND number IS NOT NULL
GROUP BY ALL
