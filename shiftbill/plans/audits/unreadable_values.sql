-- uses: parse_work_date, cast_markup, parse_currency
SELECT * FROM (
    SELECT 'west_attendance' AS table_name, source_row, 'check_date' AS column_name, check_date AS raw_text
    FROM parse_work_date WHERE work_date IS NULL
    UNION ALL
    SELECT bill_type || '_rates', source_row, 'markup_rate_text', markup_rate_text
    FROM cast_markup WHERE markup_rate IS NULL
    UNION ALL
    SELECT 'rounded_rates', source_row, 'pay_rate_text', pay_rate_text FROM parse_currency WHERE pay_rate IS NULL
)
WHERE raw_text IS NOT NULL
