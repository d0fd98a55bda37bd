-- Every worker of a file gets a row for each of its dates; a streak counts from the last day off.
-- uses: west_clean_records
WITH days AS (
    SELECT source_file,
           struct_pack(employee_no, agency, building, group_name, last_name, first_name) AS worker,
           work_date, sum(worked_hours) AS hours
    FROM west_clean_records
    GROUP BY ALL
), grid AS (
    SELECT source_file, worker, coalesce(days.hours, 0) AS hours,
           row_number() OVER (PARTITION BY source_file, worker ORDER BY work_date) AS day_no
    FROM (SELECT DISTINCT source_file, worker FROM days)
    JOIN (SELECT DISTINCT source_file, work_date FROM days) USING (source_file)
    LEFT JOIN days USING (source_file, worker, work_date)
), streaks AS (
    SELECT *, day_no - max(if(hours > 0, 0, day_no)) OVER so_far AS streak_day
    FROM grid
    WINDOW so_far AS (PARTITION BY source_file, worker ORDER BY day_no)
), periods AS (
    SELECT source_file, worker, sum(hours) AS period_total, sum(greatest(hours, 0)) AS worked,
           least(sum(if(streak_day BETWEEN 1 AND 6, least(hours, 8), 0)), 40) AS reg_hours
    FROM streaks
    GROUP BY ALL
)
SELECT source_file, worker.*, period_total, reg_hours, worked - reg_hours AS ot_hours
FROM periods
WHERE period_total <> 0
