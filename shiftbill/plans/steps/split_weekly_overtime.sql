SELECT source_row, weekly_total,
       CASE WHEN weekly_total IS NOT NULL THEN least(weekly_total, 40) END AS reg_hours,
       weekly_total - reg_hours AS ot_hours
FROM east_timesheets
