-- uses: seventh_day_overtime
SELECT week_start, employee_no, agency, building, group_name, last_name, first_name,
       sum(day_hours) AS weekly_total, sum(reg_hours) AS reg_hours, sum(ot_hours) AS ot_hours
FROM seventh_day_overtime
GROUP BY ALL
