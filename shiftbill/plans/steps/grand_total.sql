-- uses: agency_subtotals
SELECT week_start,
       sum(coalesce(COLUMNS('^(weekly_total|reg_hours|ot_hours|salary|bonus|payable)$'), 0)) AS '\1',
       'total' AS row_type, 'Total' AS building
FROM (SELECT DISTINCT week_start FROM east_timesheets) LEFT JOIN agency_subtotals USING (week_start)
GROUP BY week_start
