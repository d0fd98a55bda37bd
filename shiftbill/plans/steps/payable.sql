-- uses: east_lines
SELECT source_row, rate_row, reg_hours, ot_hours, bill_rate, bill_ot_rate, bonus_rate, bonus_ot_rate, payable
FROM east_lines
