SELECT DISTINCT * EXCLUDE (source_row, source_file, received_at) FROM west_attendance
