SELECT partition_no, record_offset, key, element FROM envelopes
