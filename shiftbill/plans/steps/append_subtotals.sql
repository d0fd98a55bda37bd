-- uses: east_lines, agency_subtotals
SELECT week_start, 'detail' AS row_type, building, agency, source_row, rate_row,
       weekly_total, reg_hours, ot_hours, salary, bonus, payable
FROM east_lines
UNION ALL BY NAME
SELECT * FROM agency_subtotals
