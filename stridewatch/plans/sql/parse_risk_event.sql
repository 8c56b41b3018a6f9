SELECT partition_no, record_offset, customer, score, riskDate FROM risk_events
