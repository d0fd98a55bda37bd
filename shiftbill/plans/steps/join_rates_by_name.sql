-- uses: rounded_lines
SELECT source_row, rate_row, reg_hours, ot_hours, name_key, bill_rate, bill_ot_rate FROM rounded_lines
