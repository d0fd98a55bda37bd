-- uses: rounded_lines
SELECT source_row, rate_row, reg_hours, ot_hours, bill_rate, bill_ot_rate, bill FROM rounded_lines
