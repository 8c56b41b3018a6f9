SELECT email AS key, CAST(json_object('email', email, 'birthYear', birthYear) AS VARCHAR) AS value
FROM profile_writes
