-- uses: seventh_day_overtime
SELECT week_start, work_date, * EXCLUDE (week_start, work_date) FROM seventh_day_overtime
