-- uses: rounded_bill_rows
SELECT week_start, line_no, row_type, building, agency, last_name, first_name, weekly_total, shift_name,
       remarks, reg_hours, ot_hours, department, job_position, pay_rate, ot_rate, markup_rate,
       bill_rate, bill_ot_rate, salary, bill
FROM rounded_bill_rows
