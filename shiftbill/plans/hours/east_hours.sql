SELECT *, replace(lower(full_name), ' ', '') AS name_key,
       if(weekly_total > 40, 40, weekly_total)::DECIMAL(19, 6) AS reg_hours,
       weekly_total - reg_hours AS ot_hours
FROM east_timesheets
