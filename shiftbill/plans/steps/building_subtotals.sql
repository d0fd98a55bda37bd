-- uses: rounded_lines
SELECT week_start, building, 'subtotal' AS row_type, 'Subtotal' AS agency,
       sum(coalesce(COLUMNS('^(weekly_total|reg_hours|ot_hours)$'), 0)) AS '\1',
       sum(coalesce(salary, 0)) AS salary, sum(coalesce(bill, 0)) AS bill
FROM rounded_lines
WHERE building IS NOT NULL
GROUP BY week_start, building
