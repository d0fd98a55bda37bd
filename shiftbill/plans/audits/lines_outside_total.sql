-- uses: all_bill_rows
SELECT bill_type, week_start, count(*) FILTER (outside) AS outside_lines,
       coalesce(sum(weekly_total) FILTER (outside), 0) AS outside_hours,
       coalesce(sum(amount) FILTER (outside), 0) AS outside_billed,
       max(amount) FILTER (row_type = 'total') AS reported_billed,
       coalesce(sum(amount) FILTER (row_type = 'detail'), 0) AS listed_billed
FROM (SELECT *, row_type = 'detail' AND recipient IS NULL AS outside FROM all_bill_rows)
WHERE bill_type <> 'west'
GROUP BY ALL
