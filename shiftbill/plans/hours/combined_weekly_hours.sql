-- uses: west_weekly_hours, east_hours, rounded_hours
SELECT bill_type, week_start, source_row AS sheet_row, employee_no, agency, building, group_name,
       last_name, first_name, name_key, weekly_total, reg_hours, ot_hours
FROM (SELECT 'west' AS bill_type, * FROM west_weekly_hours
      UNION ALL BY NAME SELECT 'east' AS bill_type, * FROM east_hours
      UNION ALL BY NAME SELECT 'rounded' AS bill_type, * FROM rounded_hours)
