-- uses: east_lines
SELECT week_start, agency, 'subtotal' AS row_type, 'Subtotal' AS building,
       sum(coalesce(COLUMNS('^(weekly_total|reg_hours|ot_hours|salary|bonus|payable)$'), 0)) AS '\1'
FROM east_lines
WHERE agency IS NOT NULL
GROUP BY week_start, agency
