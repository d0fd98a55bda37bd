-- uses: west_weekly_hours, select_rates
SELECT *, (reg_hours + 1.5 * ot_hours) * pay_rate AS salary,
       reg_hours * bonus_rate + ot_hours * bonus_ot_rate AS bonus,
       reg_hours * bill_rate + ot_hours * bill_ot_rate + bonus AS payable
FROM west_weekly_hours LEFT JOIN select_rates USING (employee_no)
