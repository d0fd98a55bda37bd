-- uses: west_file_period_hours, select_rates
WITH lines AS (
    SELECT *, (regular + 1.5 * overtime) * pay_rate AS salary,
           regular * bonus_rate + overtime * bonus_ot_rate AS bonus,
           regular * bill_rate + overtime * bill_ot_rate + bonus AS payable
    FROM (SELECT *, reg_hours::DECIMAL(20, 6) AS regular, ot_hours::DECIMAL(20, 6) AS overtime
          FROM west_file_period_hours)
    LEFT JOIN select_rates USING (employee_no)
), bill AS (
    SELECT 'detail' AS row_type, * FROM lines
    UNION ALL BY NAME
    SELECT source_file, agency, if(grouping(agency) = 0, 'subtotal', 'total') AS row_type,
           if(grouping(agency) = 0, 'Subtotal', 'Total') AS building,
           sum(coalesce(COLUMNS('^(period_total|reg_hours|ot_hours|salary|bonus|payable)$'), 0)) AS '\1'
    FROM lines
    GROUP BY source_file, ROLLUP (agency)
)
SELECT source_file, row_number() OVER in_order AS line_no, row_type,
       building, department, agency, last_name, first_name, job_position, employee_no, group_name,
       period_total, reg_hours, ot_hours, updated_pay_rate, updated_ot_rate, markup_rate, salary, bonus, payable
FROM bill
WINDOW in_order AS (PARTITION BY source_file ORDER BY agency, row_type, department,
                    employee_no, building, group_name, last_name, first_name, rate_row)
