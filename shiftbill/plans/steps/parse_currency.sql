SELECT source_row, pay_rate_text,
       CASE WHEN regexp_full_match(digits, ' *[+-]?(\d+\.?\d*|\.\d+) *')
            THEN try_cast(digits AS DECIMAL(12, 6)) END AS pay_rate
FROM (SELECT *, regexp_replace(pay_rate_text, '[$,]', '', 'g') AS digits FROM rounded_rates)
