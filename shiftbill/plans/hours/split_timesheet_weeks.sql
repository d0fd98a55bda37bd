-- uses: combined_weekly_hours
SELECT bill_type, week_start, name_key, count(*) AS sheet_rows, count(DISTINCT building) AS buildings,
       count(*) - count(DISTINCT (building, agency, weekly_total)) AS repeated_rows,
       coalesce(sum(weekly_total), 0) AS total_hours, coalesce(sum(ot_hours), 0) AS split_ot_hours,
       greatest(total_hours - 40, 0) AS pooled_ot_hours, pooled_ot_hours - split_ot_hours AS missed_ot_hours
FROM combined_weekly_hours
WHERE bill_type <> 'west' AND name_key IS NOT NULL
GROUP BY bill_type, week_start, name_key
HAVING count(*) >= 2
