SELECT partition_no, record_offset, email, birthDay FROM profile_writes
