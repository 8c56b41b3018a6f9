SELECT e.partition_no, e.record_offset, customer, e.score, birthYear
FROM risk_events e LEFT JOIN current_profiles ON email = customer
