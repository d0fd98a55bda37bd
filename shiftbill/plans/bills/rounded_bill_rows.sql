-- uses: rounded_lines, building_subtotals
WITH totals AS (
    SELECT week_start, 'total' AS row_type, 'Total' AS agency,
           sum(coalesce(COLUMNS('^(weekly_total|reg_hours|ot_hours|salary|bill)$'), 0)) AS '\1'
    FROM (SELECT DISTINCT week_start FROM rounded_lines) LEFT JOIN building_subtotals USING (week_start)
    GROUP BY week_start
)
SELECT *, row_number() OVER in_order AS line_no
FROM (SELECT 'detail' AS row_type, * FROM rounded_lines
      UNION ALL BY NAME SELECT * FROM building_subtotals
      UNION ALL BY NAME SELECT * FROM totals)
WINDOW in_order AS (PARTITION BY week_start ORDER BY building, row_type, department, source_row, rate_row)
