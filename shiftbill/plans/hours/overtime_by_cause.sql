-- uses: seventh_day_overtime
WITH weeks AS (
    SELECT week_start, building,
           sum(if(streak_day = 7, 0, ot_hours)) AS daily,
           sum(if(streak_day = 7, ot_hours, 0)) AS seventh_day,
           greatest(sum(reg_hours) - 40, 0) AS weekly
    FROM seventh_day_overtime
    GROUP BY week_start, employee_no, agency, building, group_name, last_name, first_name
    HAVING sum(day_hours) <> 0
)
SELECT week_start, building, count(*) AS worker_weeks,
       count(*) FILTER (daily + seventh_day + weekly > 0) AS with_overtime,
       sum(daily) AS daily_ot, sum(seventh_day) AS seventh_day_ot, sum(weekly) AS weekly_ot,
       sum(daily + seventh_day + weekly) AS ot_hours
FROM weeks
GROUP BY ALL
