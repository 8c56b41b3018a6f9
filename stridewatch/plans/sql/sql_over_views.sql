SELECT 'RedisSortedSet' AS view_name,
       unnest(['key', 'value', 'expiredType', 'expiredValue', 'existType', 'ch', 'incr',
               'zSetEntries']) AS field_name,
       count(*) AS row_count,
       unnest([count(key), count(value), count(expiredType), count(expiredValue), count(existType),
               count(ch), count(incr), count(entry_count)]) AS filled_count
FROM envelopes
UNION ALL
SELECT 'CustomerRecords', unnest(['customerName', 'email', 'phone', 'birthDay']), count(*),
       unnest([count(customerName), count(email), count(phone), count(birthDay)])
FROM envelopes
UNION ALL
SELECT 'CustomerRisk', unnest(['customer', 'score', 'riskDate']), count(*),
       unnest([count(customer), count(score), count(riskDate)])
FROM risk_events
