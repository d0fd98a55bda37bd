-- uses: west_daily_overtime, west_weekly_hours
WITH days AS (
    SELECT *, CASE WHEN streak_day = 7 THEN 'seventh_day' WHEN day_hours > 8 THEN 'daily' ELSE 'weekly' END AS why
    FROM west_daily_overtime
    QUALIFY ot_hours > 0 OR 40 < sum(reg_hours) OVER (
        PARTITION BY week_start, employee_no, agency, building, group_name, last_name, first_name
        ORDER BY work_date)
), firsts AS (
    SELECT week_start, employee_no, agency, building, group_name, last_name, first_name,
           min(work_date) AS first_ot_date, arg_min(why, work_date) AS cause
    FROM days
    GROUP BY ALL
)
SELECT firsts.*, ot_hours FROM firsts NATURAL JOIN west_weekly_hours WHERE ot_hours > 0
