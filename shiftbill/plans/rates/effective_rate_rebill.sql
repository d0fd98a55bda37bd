-- uses: west_weekly_hours, west_weekly_bill, rate_history
WITH repriced AS (
    SELECT week_start, agency, count(*) FILTER (origin IS NULL) AS rows_without_rate,
           coalesce(sum(reg_hours * (bill_rate + bonus_rate) + ot_hours * (bill_ot_rate + bonus_ot_rate)), 0)
               AS effective_payable
    FROM west_weekly_hours AS weeks
    LEFT JOIN rate_history ON weeks.employee_no = rate_history.employee_no
         AND coalesce(valid_from <= week_start, true) AND coalesce(valid_to > week_start, true)
    GROUP BY ALL
)
SELECT week_start, agency, payable AS card_payable, effective_payable,
       effective_payable - payable AS adjustment, rows_without_rate
FROM repriced JOIN west_weekly_bill USING (week_start, agency)
WHERE row_type = 'subtotal'
