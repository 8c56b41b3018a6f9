SELECT payload, field.key AS field_name,
       CASE WHEN field.type = 'VARCHAR' THEN 'string'
            WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(field.type) END AS json_type,
       list_contains(declared_names, field.key) AS declared,
       count(*) AS records, min(record_time) AS first_seen, max(record_time) AS last_seen
FROM (
    SELECT 'envelope' AS payload, record_time, envelope AS document,
           ['key', 'value', 'expiredType', 'expiredValue', 'existType', 'ch', 'incr', 'zSetEntries']
               AS declared_names
    FROM envelopes
    UNION ALL
    SELECT 'customer', record_time, person, ['customerName', 'email', 'phone', 'birthDay']
    FROM envelopes
    WHERE store_key = 'Customer'
    UNION ALL
    SELECT 'risk', record_time, event, ['customer', 'score', 'riskDate'] FROM risk_events
), LATERAL json_each(document) field
GROUP BY ALL
