-- uses: west_clean_records
WITH days AS (
    SELECT week_start, employee_no, agency, building, group_name, last_name, first_name, sign, work_date,
           coalesce(sum(worked_hours), 0) AS hours
    FROM (SELECT *, unnest([1, -1]) AS sign FROM west_clean_records)
    WHERE sign = 1 OR received_at < week_start + INTERVAL 8 DAY
    GROUP BY ALL
), weeks AS (
    SELECT * EXCLUDE (work_date, hours), sum(hours) AS total, sum(greatest(hours, 0))::DECIMAL(19, 6) AS worked,
           least(40, if(count(*) FILTER (hours > 0) = 7,
                        sum(least(hours, 8)) FILTER (isodow(work_date) < 7),
                        sum(least(greatest(hours, 0), 8))))::DECIMAL(19, 6) AS regular
    FROM days
    GROUP BY ALL
), priced AS (
    SELECT *, (SELECT sum(regular * (bill_rate + bonus_rate) + (worked - regular) * (bill_ot_rate + bonus_ot_rate))
               FROM west_rates WHERE west_rates.employee_no = weeks.employee_no) AS payable
    FROM weeks
    WHERE total <> 0
)
SELECT week_start, employee_no, agency, building, group_name, last_name, first_name,
       CASE sum(sign) WHEN 1 THEN 'added' WHEN -1 THEN 'removed' ELSE 'changed' END AS change_type,
       sum(sign * total) AS hours_change, sum(sign * regular) AS reg_change,
       sum(sign * (worked - regular)) AS ot_change, coalesce(sum(sign * payable), 0) AS payable_change
FROM priced
GROUP BY ALL
HAVING change_type <> 'changed' OR hours_change <> 0 OR reg_change <> 0 OR ot_change <> 0
