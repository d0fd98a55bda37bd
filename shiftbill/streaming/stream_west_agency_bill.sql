-- uses: west_lines
SELECT week_start, agency, count(*) AS lines,
       sum(coalesce(COLUMNS('^(weekly_total|reg_hours|ot_hours|salary|bonus|payable)$'), 0)) AS '\1'
FROM west_lines
GROUP BY week_start, agency
