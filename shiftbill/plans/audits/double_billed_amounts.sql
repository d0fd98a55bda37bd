-- uses: billing_ledger
SELECT bill_type, week_start, agency,
       count(DISTINCT (sheet_row, employee_no, building, group_name, last_name, first_name)) AS affected_rows,
       count(*) AS extra_lines, coalesce(sum(weekly_total), 0) AS extra_hours,
       coalesce(sum(billed), 0) AS extra_billed
FROM billing_ledger
WHERE match_no >= 2
GROUP BY ALL
