-- uses: west_lines, east_lines, rounded_lines
SELECT bill_type, week_start, source_row AS sheet_row, employee_no, agency, building, group_name,
       last_name, first_name, (row_number() OVER hours_row)::INTEGER AS match_no, rate_row, name_key,
       department, job_position, weekly_total, reg_hours, ot_hours, salary, bonus, billed
FROM (SELECT 'west' AS bill_type, *, payable AS billed FROM west_lines
      UNION ALL BY NAME SELECT 'east' AS bill_type, *, payable AS billed FROM east_lines
      UNION ALL BY NAME SELECT 'rounded' AS bill_type, *, bill AS billed FROM rounded_lines)
WINDOW hours_row AS (PARTITION BY bill_type, week_start, source_row, employee_no, agency, building,
                                  group_name, last_name, first_name ORDER BY rate_row)
