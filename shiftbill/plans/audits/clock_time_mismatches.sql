SELECT source_row, employee_no,
       CASE WHEN (check_in IS NULL) <> (check_out IS NULL) THEN 'missing_punch'
            WHEN clock_seconds < 0 THEN 'reversed'
            WHEN clock_seconds > 86400 THEN 'too_long'
            WHEN clock_seconds IS NOT NULL AND worked_hours IS NULL THEN 'no_hours'
            WHEN abs(worked_hours * 3600 - clock_seconds) > 900 THEN 'hours_differ' END AS finding,
       worked_hours, clock_seconds
FROM (SELECT *, date_diff('second', date_trunc('second', check_in), date_trunc('second', check_out)) AS clock_seconds
      FROM west_attendance)
WHERE finding IS NOT NULL
