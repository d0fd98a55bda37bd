-- uses: east_lines
SELECT source_row, rate_row, reg_hours, ot_hours, pay_rate, ot_rate, salary FROM east_lines
