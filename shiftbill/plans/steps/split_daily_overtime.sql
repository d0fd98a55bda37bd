-- uses: daily_hours
SELECT *, CASE WHEN day_hours > 8 THEN 8 WHEN day_hours > 0 THEN day_hours ELSE 0 END AS reg_hours,
       if(day_hours > 8, day_hours - 8, 0) AS ot_hours
FROM daily_hours
