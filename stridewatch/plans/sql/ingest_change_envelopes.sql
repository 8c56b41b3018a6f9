SELECT partition_no, record_offset, envelope IS NOT NULL AS readable, store_key, plain_value,
       expiredType, expiredValue, existType, ch, incr, entry_count
FROM envelopes
