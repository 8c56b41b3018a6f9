SELECT partition_no, record_offset,
       CASE WHEN event IS NULL THEN 'unreadable'
            WHEN coalesce(customer, '') = '' THEN 'no_customer'
            WHEN number IS NULL THEN 'bad_score'
            WHEN risk_time IS NULL THEN 'bad_date'
            ELSE 'valid' END AS status,
       customer, number AS score, risk_time
FROM risk_events
