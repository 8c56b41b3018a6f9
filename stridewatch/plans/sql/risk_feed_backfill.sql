SELECT CAST(event_time AS DATE) AS feed_date, customer, score, email, birthYear FROM feed_rows
