-- uses: west_lines
SELECT week_start, building, count(*) AS lines,
       sum(ot_hours) AS daily_rule_ot, sum(beyond) AS weekly_rule_ot,
       coalesce(sum(payable), 0) AS daily_rule_payable,
       coalesce(sum(within * (bill_rate + bonus_rate) + beyond * (bill_ot_rate + bonus_ot_rate)), 0)
           AS weekly_rule_payable,
       daily_rule_payable - weekly_rule_payable AS extra_cost
FROM (SELECT *, least(weekly_total, 40)::DECIMAL(20, 6) AS within,
             greatest(weekly_total - 40, 0)::DECIMAL(20, 6) AS beyond
      FROM west_lines)
GROUP BY week_start, building
