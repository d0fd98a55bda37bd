-- uses: all_card_rows
WITH jobs AS (
    SELECT bill_type, job_position, count(*) AS peers, list(pay_rate ORDER BY pay_rate) AS pay,
           (pay[(peers + 1) // 2] + pay[peers // 2 + 1]) * 0.5 AS median_pay
    FROM all_card_rows
    WHERE pay_rate IS NOT NULL
    GROUP BY bill_type, job_position
)
SELECT card.bill_type, rate_row, card.job_position, pay_rate, median_pay, peers
FROM all_card_rows AS card
JOIN jobs ON card.bill_type = jobs.bill_type AND card.job_position IS NOT DISTINCT FROM jobs.job_position
WHERE pay_rate > 2 * median_pay OR pay_rate < 0.5 * median_pay
