-- uses: west_lines, east_lines
WITH lines AS (
    SELECT *, (reg_hours + 1.5 * ot_hours) * updated_pay_rate AS updated
    FROM (SELECT 'west' AS bill_type, * FROM west_lines
          UNION ALL BY NAME SELECT 'east' AS bill_type, * FROM east_lines)
    WHERE salary IS NOT NULL AND updated_pay_rate IS NOT NULL
)
SELECT bill_type, agency, department, count(*) AS lines, count(*) FILTER (salary <> updated) AS changed_lines,
       sum(salary) AS salary, sum(updated) AS updated_salary, sum(updated - salary) AS increase
FROM lines
GROUP BY ALL
