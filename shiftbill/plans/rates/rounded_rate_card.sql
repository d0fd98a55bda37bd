-- uses: marked_up_rates
SELECT source_row, replace(lower(full_name), ' ', '') AS name_key, department, job_position,
       pay_rate, ot_rate, markup_rate, bill_rate, bill_ot_rate
FROM rounded_rates JOIN marked_up_rates ON source_row = rate_row
