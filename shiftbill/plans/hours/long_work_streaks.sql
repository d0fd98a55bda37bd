-- uses: west_clean_records
WITH worked AS (
    SELECT employee_no, name_key, week_start, work_date, sum(worked_hours) AS day_hours
    FROM west_clean_records
    GROUP BY ALL
    HAVING day_hours > 0
), runs AS (
    SELECT *, count(*) OVER (PARTITION BY employee_no, name_key, week_start) AS days_that_week,
           work_date - (row_number() OVER (PARTITION BY employee_no, name_key ORDER BY work_date))::INT AS run
    FROM worked
)
SELECT employee_no, name_key, min(work_date) AS first_date, max(work_date) AS last_date,
       count(*)::INTEGER AS streak_days, sum(day_hours) AS hours,
       (count(DISTINCT week_start) FILTER (days_that_week = 7))::INTEGER AS full_weeks
FROM runs
GROUP BY employee_no, name_key, run
HAVING count(*) >= 7
