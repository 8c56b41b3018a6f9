SELECT email, birthYear FROM profile_writes
