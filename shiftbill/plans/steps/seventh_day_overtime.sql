-- uses: consecutive_days
SELECT *, if(streak_day BETWEEN 1 AND 6, least(day_hours, 8), 0) AS reg_hours,
       if(streak_day = 0, 0, day_hours - reg_hours) AS ot_hours
FROM consecutive_days
