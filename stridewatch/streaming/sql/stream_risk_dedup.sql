SELECT DISTINCT customer, risk_time, score FROM valid_events
