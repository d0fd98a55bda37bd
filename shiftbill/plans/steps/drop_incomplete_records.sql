-- uses: parse_work_date
SELECT source_row, work_date, employee_no, agency, building, group_name, last_name, first_name
FROM west_attendance JOIN parse_work_date USING (source_row) JOIN warehouse_codes USING (warehouse_no)
WHERE work_date IS NOT NULL AND employee_no || agency || group_name || last_name || first_name IS NOT NULL
