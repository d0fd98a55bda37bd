-- uses: west_clean_records
SELECT week_start, employee_no, agency, building, group_name, last_name, first_name, work_date,
       coalesce(sum(worked_hours), 0)::DECIMAL(18, 6) AS day_hours
FROM west_clean_records
GROUP BY ALL
