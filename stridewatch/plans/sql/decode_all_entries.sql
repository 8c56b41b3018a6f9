SELECT partition_no, record_offset, pos, set_key, member, score FROM entries WHERE member IS NOT NULL
