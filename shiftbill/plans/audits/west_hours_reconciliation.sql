-- uses: parse_work_date, west_dropped_records, west_weekly_hours, west_lines
WITH entries AS (
    SELECT week_start, worked_hours AS recorded FROM west_attendance JOIN parse_work_date USING (source_row)
    UNION ALL BY NAME
    SELECT week_start, worked_hours AS dropped FROM west_dropped_records JOIN parse_work_date USING (source_row)
    UNION ALL BY NAME
    SELECT week_start, weekly_total AS kept, -weekly_total AS multiplied FROM west_weekly_hours
    UNION ALL BY NAME
    SELECT week_start, weekly_total AS multiplied, weekly_total AS reported,
           weekly_total - reg_hours - ot_hours AS negative_day,
           if(payable IS NULL, 0, reg_hours + ot_hours) AS priced,
           if(payable IS NULL, reg_hours + ot_hours, 0) AS unpriced
    FROM west_lines
)
SELECT week_start,
       sum(coalesce(COLUMNS('^(recorded|dropped|kept|multiplied|reported|negative_day|priced|unpriced)$'), 0))
           AS '\1_hours'
FROM entries
GROUP BY week_start
