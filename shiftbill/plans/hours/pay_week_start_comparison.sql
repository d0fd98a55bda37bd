-- uses: daily_hours
WITH cut AS (
    SELECT *, (isodow(work_date) - first_day + 7) % 7 AS day_no
    FROM (SELECT *, unnest(range(1, 8))::INTEGER AS first_day FROM daily_hours)
), weeks AS (
    SELECT first_day, building, sum(day_hours) AS total, sum(greatest(day_hours, 0)) AS worked,
           if(count(*) FILTER (day_hours > 0) = 7,
              sum(least(day_hours, 8)) FILTER (day_no < 6),
              sum(least(greatest(day_hours, 0), 8))) AS regular
    FROM cut
    GROUP BY first_day, work_date - day_no::INTEGER,
             employee_no, agency, building, group_name, last_name, first_name
)
SELECT first_day, building, count(*) AS worker_weeks, sum(total) AS hours,
       sum(least(regular, 40)) AS reg_hours, sum(worked - least(regular, 40)) AS ot_hours
FROM weeks
WHERE total <> 0
GROUP BY ALL
