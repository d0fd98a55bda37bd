-- uses: combined_weekly_hours
WITH workers AS (
    SELECT bill_type, week_start, building, employee_no, name_key,
           coalesce(sum(ot_hours), 0) AS ot_hours, coalesce(sum(weekly_total), 0) AS hours
    FROM combined_weekly_hours
    WHERE building IS NOT NULL AND name_key IS NOT NULL
    GROUP BY ALL
)
SELECT bill_type, week_start, building, (row_number() OVER site_week)::INTEGER AS rank_no,
       employee_no, name_key, ot_hours, hours
FROM workers
WHERE ot_hours > 0
WINDOW site_week AS (PARTITION BY bill_type, week_start, building
                     ORDER BY ot_hours DESC, employee_no, name_key)
QUALIFY rank_no <= 10
