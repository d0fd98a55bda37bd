-- uses: rounded_bill_rows
SELECT week_start, line_no, department, row_type, building, agency, source_row, rate_row,
       weekly_total, reg_hours, ot_hours, salary, bill
FROM rounded_bill_rows
