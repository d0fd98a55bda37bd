-- uses: east_hours, east_card
SELECT *, (reg_hours + 1.5 * ot_hours) * pay_rate AS salary,
       reg_hours * bonus_rate + ot_hours * bonus_ot_rate AS bonus,
       reg_hours * bill_rate + ot_hours * bill_ot_rate + bonus AS payable
FROM east_hours LEFT JOIN east_card USING (building, name_key)
