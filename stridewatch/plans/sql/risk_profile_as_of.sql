SELECT customer, risk_time, r.score, held.birthYear, held.record_time AS profile_time,
       coalesce(held.birthYear <> today.birthYear, false) AS corrected_later
FROM readings r
LEFT JOIN profile_writes held ON held.email = customer AND held.record_time <= risk_time
LEFT JOIN current_profiles today ON today.email = customer
QUALIFY row_number() OVER (PARTITION BY customer, risk_time ORDER BY held.recency) = 1
