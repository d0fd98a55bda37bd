-- uses: billing_ledger
SELECT bill_type, rate_row, employee_no, building, full_name, if(match_key IS NULL, 'no_key', 'no_hours') AS reason
FROM (SELECT 'west' AS bill_type, source_row AS rate_row, employee_no, NULL AS building, full_name,
             employee_no AS match_key
      FROM west_rates
      UNION ALL SELECT 'east', source_row, NULL, building, full_name, building || full_name FROM east_rates
      UNION ALL SELECT 'rounded', source_row, NULL, NULL, full_name, full_name FROM rounded_rates)
ANTI JOIN billing_ledger USING (bill_type, rate_row)
