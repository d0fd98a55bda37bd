-- uses: billing_ledger
WITH weeks AS (
    SELECT bill_type, agency, week_start, (round(coalesce(sum(billed), 0), 2) * 100)::HUGEINT AS cents,
           least(last_day(week_start) - week_start + 1, 7) AS days,
           sign(cents) * ((2 * abs(cents) * days + 7) // 14) AS first_cents
    FROM billing_ledger
    GROUP BY bill_type, agency, week_start
), shares AS (
    SELECT bill_type, agency, week_start AS day, first_cents AS cents FROM weeks
    UNION ALL
    SELECT bill_type, agency, week_start + 6, cents - first_cents FROM weeks WHERE days < 7
)
SELECT bill_type, agency, date_trunc('month', day)::DATE AS month_start, count(*) AS weeks,
       sum(cents)::DECIMAL(26, 0) * 0.01 AS accrued
FROM shares
GROUP BY ALL
