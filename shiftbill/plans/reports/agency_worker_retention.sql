-- uses: combined_weekly_hours
WITH active AS (
    SELECT DISTINCT agency, (bill_type, employee_no, name_key) AS worker, week_start,
           min(week_start) OVER (PARTITION BY agency, bill_type, employee_no, name_key) AS cohort_week
    FROM combined_weekly_hours
    WHERE weekly_total > 0 AND agency IS NOT NULL AND name_key IS NOT NULL
), cohorts AS (
    SELECT agency, cohort_week, count(DISTINCT worker) AS cohort_size FROM active GROUP BY ALL
)
SELECT agency, cohort_week, week_start, cohort_size, count(*) AS active_workers,
       count(*) / cohort_size AS retention
FROM active NATURAL JOIN cohorts
GROUP BY agency, cohort_week, week_start, cohort_size
