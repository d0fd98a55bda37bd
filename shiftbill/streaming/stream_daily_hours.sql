-- uses: west_clean_records
SELECT building, work_date, count(*) AS records, count(DISTINCT (employee_no, name_key)) AS people,
       coalesce(sum(worked_hours), 0) AS hours, count(*) FILTER (late) AS late_records,
       coalesce(sum(worked_hours) FILTER (late), 0) AS late_hours, max(received_at) AS last_received_at
FROM (SELECT *, received_at >= week_start + INTERVAL 8 DAY AS late FROM west_clean_records)
GROUP BY ALL
