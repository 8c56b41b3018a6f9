SELECT partition_no, record_offset, customerName, email, phone, birthDay FROM envelopes
