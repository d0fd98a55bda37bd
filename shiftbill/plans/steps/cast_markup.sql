SELECT *,
       CASE WHEN regexp_full_match(markup_rate_text, ' *[+-]?(\d+\.?\d*|\.\d+) *')
            THEN try_cast(markup_rate_text AS DECIMAL(9, 6)) END AS markup_rate
FROM (SELECT 'west' AS bill_type, source_row, markup_rate_text FROM west_rates
      UNION ALL SELECT 'east', source_row, markup_rate_text FROM east_rates
      UNION ALL SELECT 'rounded', source_row, markup_rate_text FROM rounded_rates)
