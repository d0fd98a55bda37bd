-- uses: east_lines
SELECT source_row, rate_row, reg_hours, ot_hours, bonus_rate, bonus_ot_rate, bonus FROM east_lines
