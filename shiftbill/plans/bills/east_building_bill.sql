-- uses: east_hours, east_card
WITH lines AS (
    SELECT *, (reg_hours + 1.5 * ot_hours) * pay_rate AS salary,
           reg_hours * bonus_rate + ot_hours * bonus_ot_rate AS bonus,
           reg_hours * bill_rate + ot_hours * bill_ot_rate + bonus AS payable
    FROM east_hours
    LEFT JOIN (SELECT * EXCLUDE (building) FROM east_card WHERE building = 'NJ1') USING (name_key)
), bill AS (
    SELECT 'detail' AS row_type, * FROM lines
    UNION ALL BY NAME
    SELECT week_start, agency, if(grouping(agency) = 0, 'subtotal', 'total') AS row_type,
           if(grouping(agency) = 0, 'Subtotal', 'Total') AS building,
           coalesce(sum(COLUMNS('^(weekly_total|reg_hours|ot_hours|salary|bonus|payable)$'))
                    FILTER (agency IS NOT NULL), 0) AS '\1'
    FROM lines
    GROUP BY week_start, ROLLUP (agency)
    HAVING agency IS NOT NULL OR grouping(agency) = 1
)
SELECT week_start, row_number() OVER in_order AS line_no, row_type,
       building, department, agency, last_name, first_name, job_position, shift_name, remarks,
       weekly_total, reg_hours, ot_hours, updated_pay_rate, updated_ot_rate, markup_rate,
       salary, bonus, payable
FROM bill
WINDOW in_order AS (PARTITION BY week_start ORDER BY agency, row_type, department, source_row, rate_row)
