-- uses: east_lines, agency_subtotals, grand_total
SELECT *, row_number() OVER in_order AS line_no
FROM (SELECT 'detail' AS row_type, * FROM east_lines
      UNION ALL BY NAME SELECT * FROM agency_subtotals
      UNION ALL BY NAME SELECT * FROM grand_total)
WINDOW in_order AS (PARTITION BY week_start ORDER BY agency, row_type, department, source_row, rate_row)
