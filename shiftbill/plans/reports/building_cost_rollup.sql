-- uses: billing_ledger
SELECT ['department', 'building', 'bill_type', 'company'][
           1 + grouping(department) + grouping(building) + grouping(bill_type)] AS level,
       bill_type, building, department, count(*) AS lines, sum(reg_hours + ot_hours) AS paid_hours,
       sum(salary) AS salary, sum(billed) AS billed, sum(billed::DECIMAL(36, 13) - salary) AS margin,
       sum(billed) / nullif(paid_hours, 0) AS cost_per_hour
FROM billing_ledger
WHERE salary IS NOT NULL AND billed IS NOT NULL
GROUP BY ROLLUP (bill_type, building, department)
HAVING count(*) > 0
