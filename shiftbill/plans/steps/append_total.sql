-- uses: append_subtotals, grand_total
SELECT * FROM append_subtotals UNION ALL BY NAME SELECT * FROM grand_total
