-- uses: east_lines
SELECT source_row, rate_row, reg_hours, ot_hours, building, name_key, pay_rate, ot_rate,
       bill_rate, bill_ot_rate, bonus_rate, bonus_ot_rate
FROM east_lines
