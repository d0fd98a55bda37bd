-- uses: all_card_rows
WITH agreed AS (
    SELECT *, pay_rate * (1 + markup_rate::DECIMAL(19, 6)) AS marked_up
    FROM all_card_rows
    WHERE bill_type <> 'rounded'
), checks AS (
    SELECT bill_type, rate_row, 'bill_rate' AS column_name, bill_rate AS stated, marked_up AS exact FROM agreed
    UNION ALL
    SELECT bill_type, rate_row, 'bill_ot_rate', bill_ot_rate, 1.5 * marked_up FROM agreed
    UNION ALL
    SELECT bill_type, rate_row, 'updated_ot_rate', updated_ot_rate, 1.5 * updated_pay_rate
    FROM agreed
    WHERE bill_type = 'east'
)
SELECT * EXCLUDE (exact), round(exact, 6) AS expected FROM checks WHERE abs(stated - exact) > 0.005
