-- uses: west_weekly_bill, east_weekly_bill, rounded_weekly_bill
SELECT 'west' AS bill_type, week_start, row_type, agency AS recipient, weekly_total, payable AS amount
FROM west_weekly_bill
UNION ALL
SELECT 'east', week_start, row_type, agency, weekly_total, payable FROM east_weekly_bill
UNION ALL
SELECT 'rounded', week_start, row_type, building, weekly_total, bill::DECIMAL(24, 2) FROM rounded_weekly_bill
