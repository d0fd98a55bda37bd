-- uses: west_lines
WITH bill AS (
    SELECT 'detail' AS row_type, * FROM west_lines
    UNION ALL BY NAME
    SELECT week_start, agency, if(grouping(agency) = 0, 'subtotal', 'total') AS row_type,
           if(grouping(agency) = 0, 'Subtotal', 'Total') AS building,
           sum(coalesce(COLUMNS('^(weekly_total|reg_hours|ot_hours|salary|bonus|payable)$'), 0)) AS '\1'
    FROM west_lines
    GROUP BY week_start, ROLLUP (agency)
)
SELECT week_start, row_number() OVER in_order AS line_no, row_type,
       building, department, agency, last_name, first_name, job_position, employee_no, group_name,
       mon_hours, tue_hours, wed_hours, thu_hours, fri_hours, sat_hours, sun_hours,
       weekly_total, reg_hours, ot_hours, updated_pay_rate, updated_ot_rate, markup_rate,
       salary, bonus, payable
FROM bill
WINDOW in_order AS (PARTITION BY week_start ORDER BY agency, row_type, department,
                    employee_no, building, group_name, last_name, first_name, rate_row)
