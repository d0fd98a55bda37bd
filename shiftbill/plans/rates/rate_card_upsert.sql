WITH winners AS (
    SELECT * FROM rate_updates
    WHERE employee_no IS NOT NULL AND effective_date <= DATE '2024-03-17' AND change_type IN ('upsert', 'delete')
    QUALIFY 1 = row_number() OVER (PARTITION BY employee_no
                                   ORDER BY effective_date DESC, received_at DESC, update_id DESC)
)
SELECT 'card' AS origin, * RENAME (source_row AS origin_id) FROM west_rates ANTI JOIN winners USING (employee_no)
UNION ALL
SELECT 'update', * EXCLUDE (received_at, change_type, effective_date) FROM winners WHERE change_type = 'upsert'
