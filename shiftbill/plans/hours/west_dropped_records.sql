-- uses: parse_work_date, drop_incomplete_records
SELECT source_row, source_file,
       CASE WHEN raw.check_date IS NULL THEN 'no_date'
            WHEN work_date IS NULL THEN 'unreadable_date'
            WHEN warehouse_no IS NULL THEN 'no_warehouse'
            WHEN warehouse_no NOT IN (SELECT warehouse_no FROM warehouse_codes) THEN 'unmapped_warehouse'
            WHEN employee_no IS NULL THEN 'no_employee'
            WHEN agency IS NULL THEN 'no_agency'
            WHEN group_name IS NULL THEN 'no_group'
            WHEN last_name IS NULL OR first_name IS NULL THEN 'no_name' END AS reason,
       warehouse_no, employee_no, raw.check_date, worked_hours
FROM west_attendance AS raw
JOIN parse_work_date USING (source_row)
ANTI JOIN drop_incomplete_records USING (source_row)
