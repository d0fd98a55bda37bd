SELECT source_row, lower(last_name) AS last_name, lower(first_name) AS first_name FROM west_attendance
