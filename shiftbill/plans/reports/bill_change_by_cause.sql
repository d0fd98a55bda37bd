-- uses: west_lines, east_lines, rounded_lines
WITH lines AS (
    SELECT 'west' AS bill_type, *, payable AS billed, bill_ot_rate + bonus_ot_rate AS top_rate FROM west_lines
    UNION ALL BY NAME
    SELECT 'east' AS bill_type, *, payable AS billed, bill_ot_rate + bonus_ot_rate AS top_rate FROM east_lines
    UNION ALL BY NAME
    SELECT 'rounded' AS bill_type, *, bill AS billed, bill_ot_rate AS top_rate FROM rounded_lines
),
later AS (
    SELECT bill_type, agency, [employee_no, name_key]::VARCHAR AS worker, week_start,
           sum(billed) AS cost, sum(ot_hours * top_rate) AS overtime
    FROM lines
    WHERE agency IS NOT NULL AND billed IS NOT NULL
    GROUP BY ALL
),
earlier AS (
    SELECT * REPLACE (week_start + 7 AS week_start) FROM later
    QUALIFY later.week_start + 7 <= max(later.week_start) OVER (PARTITION BY bill_type)
)
SELECT bill_type, agency, week_start,
       coalesce(sum(earlier.cost), 0) AS previous_billed, coalesce(sum(later.cost), 0) AS billed,
       count(*) - count(earlier.cost) AS joined_workers, count(*) - count(later.cost) AS left_workers,
       coalesce(sum(later.cost) FILTER (earlier.cost IS NULL), 0) AS joined_billed,
       coalesce(sum(earlier.cost) FILTER (later.cost IS NULL), 0) AS left_billed,
       coalesce(sum(later.cost - later.overtime - earlier.cost + earlier.overtime), 0) AS regular_change,
       coalesce(sum(later.overtime - earlier.overtime), 0) AS overtime_change
FROM later FULL JOIN earlier USING (bill_type, agency, worker, week_start)
GROUP BY ALL
