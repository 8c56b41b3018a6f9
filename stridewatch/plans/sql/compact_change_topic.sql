SELECT partition_no, record_offset, store_key, coalesce(live_adds, 0) AS live_adds,
       octet_length(record_value) AS value_bytes
FROM envelopes
LEFT JOIN (
    SELECT partition_no, record_offset, count(*) AS live_adds
    FROM set_adds
    WHERE recency = 1
    GROUP BY ALL
) live USING (partition_no, record_offset)
WHERE store_key IS NOT NULL
QUALIFY live.live_adds > 0 OR value IS NOT NULL AND 1 = row_number() OVER (
    PARTITION BY store_key, value IS NULL
    ORDER BY record_time DESC, partition_no DESC, record_offset DESC
)
