SELECT 2 AS run_no, customer, score, email, birthYear FROM feed_rows
