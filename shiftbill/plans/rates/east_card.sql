-- uses: cast_markup
SELECT source_row AS rate_row, building, replace(lower(full_name), ' ', '') AS name_key,
       department, job_position, pay_rate, pay_rate * 1.5 AS ot_rate, markup_rate,
       updated_pay_rate, updated_ot_rate, bill_rate, bill_ot_rate, bonus_rate, bonus_ot_rate
FROM east_rates JOIN cast_markup USING (source_row)
WHERE bill_type = 'east'
