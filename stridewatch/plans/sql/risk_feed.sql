SELECT customer AS key,
       concat('{"customer":', to_json(customer), ',"score":' || to_json(score),
              ',"email":', to_json(email), ',"birthYear":', to_json(birthYear), '}') AS value
FROM feed_rows
