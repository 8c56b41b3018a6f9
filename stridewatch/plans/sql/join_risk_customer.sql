SELECT customer, score, email, birthYear FROM feed_rows
