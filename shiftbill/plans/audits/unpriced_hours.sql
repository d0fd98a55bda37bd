-- uses: billing_ledger
SELECT bill_type, building, employee_no, name_key,
       CASE WHEN name_key IS NULL THEN 'no_name' WHEN rate_row IS NULL THEN 'no_rate_row'
            WHEN weekly_total IS NULL THEN 'no_hours' ELSE 'blank_rate' END AS reason,
       count(*) AS lines, coalesce(sum(weekly_total), 0) AS hours,
       min(week_start) AS first_week, max(week_start) AS last_week
FROM billing_ledger
WHERE billed IS NULL
GROUP BY ALL
