-- uses: billing_ledger
WITH weeks AS (
    SELECT week_start, agency, count(*) AS lines, count(*) - count(billed) AS unpriced_lines,
           coalesce(sum(weekly_total), 0) AS hours, coalesce(sum(ot_hours), 0) AS ot_hours,
           coalesce(sum(salary), 0) AS salary, coalesce(sum(billed), 0) AS billed
    FROM billing_ledger
    WHERE agency IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       (SELECT billed FROM weeks WHERE agency = this.agency AND week_start = this.week_start - 7)
           AS previous_billed,
       (SELECT sum(billed) FROM weeks
        WHERE agency = this.agency AND week_start BETWEEN this.week_start - 21 AND this.week_start)
           AS four_week_billed,
       billed / (SELECT nullif(sum(billed), 0) FROM weeks WHERE week_start = this.week_start) AS week_share
FROM weeks AS this
