-- uses: rounded_lines
SELECT week_start, building, count(*) AS lines,
       sum(round(salary::DECIMAL(26, 13) * (1.0 + markup_rate), 6))::DECIMAL(37, 13) AS before_cents,
       sum(reg_hours * bill_rate + ot_hours * bill_ot_rate)::DECIMAL(37, 13) - before_cents AS rate_drift,
       sum(bill - reg_hours * bill_rate - ot_hours * bill_ot_rate) AS line_drift,
       sum(bill) AS billed
FROM rounded_lines
WHERE bill IS NOT NULL
GROUP BY week_start, building
