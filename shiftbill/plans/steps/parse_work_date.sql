WITH cut AS (
    SELECT source_row, check_date, regexp_extract(trim(check_date, ' '), '^[^ T]*') AS written
    FROM west_attendance
), parsed AS (
    SELECT source_row, check_date,
           CASE WHEN regexp_full_match(written, '\d{4}-\d\d-\d\d') THEN try_strptime(written, '%Y-%m-%d')
                WHEN regexp_full_match(written, '\d\d?/\d\d?/\d{4}') THEN try_strptime(written, '%m/%d/%Y')
           END::DATE AS found
    FROM cut
)
SELECT source_row, check_date, CASE WHEN year(found) > 0 THEN found END AS work_date,
       date_trunc('week', work_date)::DATE AS week_start
FROM parsed
