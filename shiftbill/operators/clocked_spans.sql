-- uses: west_clean_records
SELECT *, date_trunc('second', check_in) AS began, date_trunc('second', check_out) AS ended
FROM west_clean_records
WHERE ended > began
