-- uses: all_card_rows
SELECT bill_type, employee_no, building, name_key, count(*) AS rate_rows,
       min(rate_row) AS first_row, max(rate_row) AS last_row, count(DISTINCT pay_rate) AS distinct_pay_rates,
       min(pay_rate) AS min_pay_rate, max(pay_rate) AS max_pay_rate
FROM all_card_rows
WHERE CASE bill_type WHEN 'west' THEN employee_no WHEN 'east' THEN building || name_key ELSE name_key END
      IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 2
