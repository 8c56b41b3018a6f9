SELECT customer, risk_time, r.score, birthYear, record_time AS profile_time
FROM readings r JOIN current_profiles ON email = customer
