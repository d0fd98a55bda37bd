-- uses: billing_ledger
SELECT bill_type, week_start, building, count(*) AS lines, count(*) - count(billed) AS unpriced_lines,
       coalesce(sum(weekly_total), 0) AS hours, coalesce(sum(ot_hours), 0) AS ot_hours,
       coalesce(sum(billed), 0) AS billed
FROM billing_ledger
WHERE bill_type <> 'west'
GROUP BY ALL
