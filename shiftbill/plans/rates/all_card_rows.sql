-- uses: select_rates, east_card, rounded_rate_card
SELECT 'west' AS bill_type, * FROM select_rates
UNION ALL BY NAME SELECT 'east' AS bill_type, * FROM east_card
UNION ALL BY NAME SELECT 'rounded' AS bill_type, * RENAME (source_row AS rate_row) FROM rounded_rate_card
