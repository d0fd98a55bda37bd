-- uses: pivot_days, cap_weekly_regular
SELECT week_start, employee_no, agency, building, group_name, last_name, first_name,
       replace(first_name || last_name, ' ', '') AS name_key,
       mon_hours, tue_hours, wed_hours, thu_hours, fri_hours, sat_hours, sun_hours,
       weekly_total, reg_hours, ot_hours
FROM pivot_days
JOIN cap_weekly_regular USING (week_start, employee_no, agency, building, group_name, last_name, first_name)
WHERE weekly_total <> 0
