SELECT customer AS key,
       '{' || concat_ws(',', '"customer":' || to_json(customer), '"score":' || to_json(score)) || '}'
           AS value
FROM risk_events
