-- uses: west_lines
SELECT week_start, employee_no, agency, building, group_name, last_name, first_name, reg_hours, ot_hours,
       rate_row, pay_rate, bill_rate, bill_ot_rate, bonus_rate, bonus_ot_rate
FROM west_lines
