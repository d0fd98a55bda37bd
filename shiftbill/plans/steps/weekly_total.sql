-- uses: daily_hours
SELECT * EXCLUDE (work_date, day_hours), sum(day_hours) AS weekly_total FROM daily_hours GROUP BY ALL
