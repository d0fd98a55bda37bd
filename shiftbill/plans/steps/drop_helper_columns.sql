-- uses: east_lines
SELECT building, week_start, agency, last_name, first_name, weekly_total, shift_name, remarks, reg_hours,
       ot_hours, department, job_position, markup_rate, updated_pay_rate, updated_ot_rate,
       salary, bonus, payable
FROM east_lines
