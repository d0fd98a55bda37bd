-- uses: cast_markup, parse_currency
SELECT source_row AS rate_row, pay_rate, pay_rate * 1.5 AS ot_rate, markup_rate,
       round(pay_rate * (1 + markup_rate::DECIMAL(19, 6)), 2)::DECIMAL(18, 2) AS bill_rate,
       round(ot_rate * (1 + markup_rate::DECIMAL(19, 6)), 2)::DECIMAL(18, 2) AS bill_ot_rate
FROM parse_currency JOIN cast_markup USING (source_row)
WHERE bill_type = 'rounded'
