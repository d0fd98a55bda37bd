SELECT * EXCLUDE (remarks) FROM west_attendance
