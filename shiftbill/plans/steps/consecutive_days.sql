-- uses: daily_hours
WITH runs AS (
    SELECT *, (week_start, employee_no, agency, building, group_name, last_name, first_name) AS worker_week,
           work_date - (row_number() OVER (PARTITION BY worker_week ORDER BY work_date))::INTEGER AS run
    FROM daily_hours
    WHERE day_hours > 0
)
SELECT * EXCLUDE (worker_week, run),
       (row_number() OVER (PARTITION BY worker_week, run ORDER BY work_date))::INTEGER AS streak_day
FROM runs
UNION ALL
SELECT *, 0 FROM daily_hours WHERE day_hours <= 0
