WITH winners AS (
    SELECT * FROM rate_updates
    WHERE employee_no IS NOT NULL AND effective_date IS NOT NULL AND change_type IN ('upsert', 'delete')
    QUALIFY 1 = row_number() OVER (PARTITION BY employee_no, effective_date
                                   ORDER BY received_at DESC, update_id DESC)
), versions AS (
    SELECT 'card' AS origin, source_row AS origin_id, * FROM west_rates WHERE employee_no IS NOT NULL
    UNION ALL BY NAME
    SELECT 'update' AS origin, update_id AS origin_id, * FROM winners WHERE change_type = 'upsert'
)
SELECT origin, origin_id, employee_no, effective_date AS valid_from,
       (SELECT min(winners.effective_date) FROM winners
        WHERE winners.employee_no = versions.employee_no
          AND coalesce(winners.effective_date > versions.effective_date, true)) AS valid_to,
       full_name, department, job_position, pay_rate, updated_pay_rate, markup_rate_text,
       bill_rate, bill_ot_rate, bonus_rate, bonus_ot_rate
FROM versions
