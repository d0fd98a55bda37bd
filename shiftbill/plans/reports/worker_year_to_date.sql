-- uses: billing_ledger
WITH weeks AS (
    SELECT bill_type, employee_no, name_key, week_start, year(week_start + 6)::INTEGER AS pay_year,
           coalesce(sum(weekly_total), 0) AS hours, coalesce(sum(ot_hours), 0) AS ot_hours,
           coalesce(sum(salary), 0) AS salary
    FROM billing_ledger
    WHERE match_no = 1 AND name_key IS NOT NULL
    GROUP BY ALL
)
SELECT *, sum(hours) OVER so_far AS ytd_hours, sum(ot_hours) OVER so_far AS ytd_ot_hours,
       sum(salary) OVER so_far AS ytd_salary
FROM weeks
WINDOW so_far AS (PARTITION BY bill_type, employee_no, name_key, pay_year ORDER BY week_start)
