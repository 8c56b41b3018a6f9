SELECT partition_no, record_offset, member FROM envelopes
