SELECT date_trunc('hour', due_at) AS due_hour, count(*) AS pairs, count(*) - count(lag_s) AS unpublished,
       list_sort(list(lag_s))[(50 * count(lag_s) + 99) // 100] AS p50_lag_s,
       list_sort(list(lag_s))[(95 * count(lag_s) + 99) // 100] AS p95_lag_s,
       max(lag_s) AS max_lag_s
FROM (
    SELECT due_at, (epoch_us(record_time) - epoch_us(due_at)) / 1e6 AS lag_s
    FROM (
        SELECT json_array(customer, score, email, birthYear) AS message,
               greatest(event_time, profile_time) AS due_at
        FROM feed_rows
    ) due
    ASOF LEFT JOIN (
        SELECT json_array(customer, score, email, birthYear) AS message, record_time FROM published_messages
    ) sent ON due.message = sent.message AND due_at <= record_time
)
GROUP BY due_hour
