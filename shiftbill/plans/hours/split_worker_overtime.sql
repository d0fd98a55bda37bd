-- uses: west_clean_records, west_weekly_hours
WITH people AS (
    SELECT week_start, employee_no, name_key,
           count(DISTINCT (agency, building, group_name, last_name, first_name)) AS worker_keys
    FROM west_clean_records
    GROUP BY ALL
), days AS (
    SELECT week_start, employee_no, name_key, work_date, coalesce(sum(worked_hours), 0) AS hours
    FROM west_clean_records
    GROUP BY ALL
), pooled AS (
    SELECT week_start, employee_no, name_key, sum(hours) AS weekly_total, sum(greatest(hours, 0)) AS worked,
           if(count(*) FILTER (hours > 0) = 7,
              sum(least(hours, 8)) FILTER (isodow(work_date) < 7),
              sum(least(greatest(hours, 0), 8))) AS regular
    FROM days
    GROUP BY ALL
), billed AS (
    SELECT week_start, employee_no, name_key, sum(ot_hours) AS ot_hours FROM west_weekly_hours GROUP BY ALL
)
SELECT week_start, employee_no, name_key, worker_keys, weekly_total, coalesce(ot_hours, 0) AS split_ot_hours,
       if(weekly_total = 0, 0, worked - least(regular, 40)) AS pooled_ot_hours,
       pooled_ot_hours - split_ot_hours AS missed_ot_hours
FROM people NATURAL JOIN pooled NATURAL LEFT JOIN billed
WHERE worker_keys >= 2
