-- uses: daily_hours
SELECT * EXCLUDE (work_date, day_hours),
       sum(if(isodow(work_date) = 1, day_hours, 0)) AS mon_hours,
       sum(if(isodow(work_date) = 2, day_hours, 0)) AS tue_hours,
       sum(if(isodow(work_date) = 3, day_hours, 0)) AS wed_hours,
       sum(if(isodow(work_date) = 4, day_hours, 0)) AS thu_hours,
       sum(if(isodow(work_date) = 5, day_hours, 0)) AS fri_hours,
       sum(if(isodow(work_date) = 6, day_hours, 0)) AS sat_hours,
       sum(if(isodow(work_date) = 7, day_hours, 0)) AS sun_hours
FROM daily_hours
GROUP BY ALL
