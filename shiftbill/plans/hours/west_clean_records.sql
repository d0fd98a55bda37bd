-- uses: parse_work_date, drop_incomplete_records
SELECT source_row, source_file, received_at, week_start, kept.work_date,
       kept.employee_no, kept.agency, building, kept.group_name,
       lower(kept.last_name) AS last_name, lower(kept.first_name) AS first_name,
       replace(lower(kept.first_name) || lower(kept.last_name), ' ', '') AS name_key,
       worked_hours, check_in, check_out
FROM drop_incomplete_records AS kept
JOIN west_attendance USING (source_row)
JOIN parse_work_date USING (source_row)
