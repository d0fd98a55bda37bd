-- uses: east_bill_rows
SELECT week_start, line_no, row_type, building, department, agency, last_name, first_name, job_position,
       shift_name, remarks, weekly_total, reg_hours, ot_hours, updated_pay_rate, updated_ot_rate, markup_rate,
       salary, bonus, payable
FROM east_bill_rows
