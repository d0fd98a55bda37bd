-- uses: west_clean_records
WITH first_copies AS (
    SELECT * EXCLUDE (source_row, source_file, received_at), min(source_row) AS first_row
    FROM west_attendance
    GROUP BY ALL
), days AS (
    SELECT week_start, employee_no, agency, building, group_name, last_name, first_name, sign, work_date,
           coalesce(sum(worked_hours), 0) AS hours
    FROM (SELECT *, unnest([1, -1]) AS sign FROM west_clean_records)
    WHERE sign = 1 OR source_row IN (SELECT first_row FROM first_copies)
    GROUP BY ALL
), weeks AS (
    SELECT * EXCLUDE (work_date, hours), sum(hours) AS total, sum(greatest(hours, 0))::DECIMAL(19, 6) AS worked,
           least(40, if(count(*) FILTER (hours > 0) = 7,
                        sum(least(hours, 8)) FILTER (isodow(work_date) < 7),
                        sum(least(greatest(hours, 0), 8))))::DECIMAL(19, 6) AS regular
    FROM days
    GROUP BY ALL
), lines AS (
    SELECT *, regular * (bill_rate + bonus_rate) + (worked - regular) * (bill_ot_rate + bonus_ot_rate) AS payable
    FROM weeks LEFT JOIN west_rates USING (employee_no)
    WHERE total <> 0
)
SELECT week_start, agency, sum(sign * total) AS extra_hours, sum(sign * (worked - regular)) AS extra_ot_hours,
       coalesce(sum(sign * payable), 0) AS extra_payable
FROM lines
GROUP BY ALL
HAVING extra_hours <> 0 OR extra_ot_hours <> 0 OR extra_payable <> 0
