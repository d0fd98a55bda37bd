-- uses: rounded_hours, rounded_rate_card
SELECT *, reg_hours * pay_rate + ot_hours * ot_rate AS salary,
       round(reg_hours * bill_rate + ot_hours * bill_ot_rate, 2)::DECIMAL(24, 2) AS bill
FROM rounded_hours
LEFT JOIN (SELECT * RENAME (source_row AS rate_row) FROM rounded_rate_card) USING (name_key)
