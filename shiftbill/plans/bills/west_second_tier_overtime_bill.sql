-- uses: seventh_day_overtime, west_lines
WITH doubled AS (
    SELECT week_start, employee_no, agency, building, group_name, last_name, first_name,
           sum(greatest(day_hours - if(streak_day = 7, 8, 12), 0))::DECIMAL(19, 6) AS double_hours
    FROM seventh_day_overtime
    GROUP BY ALL
), agreed AS (
    SELECT DISTINCT ON (employee_no) employee_no, bill_dt_rate, bonus_dt_rate
    FROM west_double_time_rates
    ORDER BY source_row DESC
), raises AS (
    SELECT *, coalesce(bonus_dt_rate - bonus_ot_rate, greatest(2.0 * bonus_rate - bonus_ot_rate, 0)) AS bonus_step,
           coalesce(bill_dt_rate - bill_ot_rate, greatest(2.0 * bill_rate - bill_ot_rate, 0)) AS bill_step,
           double_hours * bonus_step AS bonus_raise, bonus_raise + double_hours * bill_step AS payable_raise
    FROM west_lines NATURAL JOIN doubled LEFT JOIN agreed USING (employee_no)
), lines AS (
    SELECT * REPLACE (ot_hours - double_hours AS ot_hours, salary + 0.5 * double_hours * pay_rate AS salary,
                      bonus + bonus_raise AS bonus, payable + payable_raise AS payable),
           if(payable IS NULL, NULL, payable_raise) AS double_time_extra
    FROM raises
), bill AS (
    SELECT 'detail' AS row_type, * FROM lines
    UNION ALL BY NAME
    SELECT week_start, agency, if(grouping(agency) = 0, 'subtotal', 'total') AS row_type,
           if(grouping(agency) = 0, 'Subtotal', 'Total') AS building,
           sum(coalesce(COLUMNS('^(weekly_total|(?:reg|ot)_hours|double_.*|salary|bonus|payable)$'), 0)) AS '\1'
    FROM lines
    GROUP BY week_start, ROLLUP (agency)
)
SELECT week_start, row_number() OVER in_order AS line_no, row_type,
       building, department, agency, last_name, first_name, job_position, employee_no, group_name,
       mon_hours, tue_hours, wed_hours, thu_hours, fri_hours, sat_hours, sun_hours,
       weekly_total, reg_hours, ot_hours, double_hours, updated_pay_rate, updated_ot_rate, markup_rate,
       salary, bonus, payable, double_time_extra
FROM bill
WINDOW in_order AS (PARTITION BY week_start ORDER BY agency, row_type, department,
                    employee_no, building, group_name, last_name, first_name, rate_row)
