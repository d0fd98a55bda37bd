-- A float's text is the shortest decimal that identifies it, and casting text rounds halves away from zero.
-- uses: rounded_lines
WITH floats AS (
    SELECT *, pay_rate::TEXT::DOUBLE AS pay, markup_rate::TEXT::DOUBLE + 1 AS factor,
           weekly_total::TEXT::DOUBLE AS total, least(total, 40) AS regular
    FROM rounded_lines
    WHERE bill IS NOT NULL
)
SELECT source_row AS sheet_row, rate_row, week_start,
       (pay * factor)::TEXT::DECIMAL(18, 2) AS legacy_rate,
       ((pay * 1.5::DOUBLE) * factor)::TEXT::DECIMAL(18, 2) AS legacy_ot_rate,
       (legacy_rate::DOUBLE * regular + legacy_ot_rate::DOUBLE * (total - regular))::TEXT::DECIMAL(28, 2)
           AS legacy_bill,
       bill, bill - legacy_bill AS difference
FROM floats
