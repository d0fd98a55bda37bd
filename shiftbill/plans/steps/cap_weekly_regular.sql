-- uses: weekly_split_totals
SELECT * REPLACE (least(reg_hours, 40)::DECIMAL(20, 6) AS reg_hours,
                  (ot_hours + reg_hours - least(reg_hours, 40))::DECIMAL(20, 6) AS ot_hours)
FROM weekly_split_totals
