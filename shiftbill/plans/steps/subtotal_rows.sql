-- uses: append_total
SELECT * EXCLUDE (source_row, rate_row) FROM append_total WHERE row_type = 'subtotal'
