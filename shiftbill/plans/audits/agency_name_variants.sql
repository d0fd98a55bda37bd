-- uses: combined_weekly_hours
SELECT agency, first(agency) OVER spellings AS usual_agency, count(*) AS hours_rows,
       coalesce(sum(weekly_total), 0) AS hours, min(week_start) AS first_week, max(week_start) AS last_week
FROM combined_weekly_hours
WHERE agency IS NOT NULL
GROUP BY agency
WINDOW spellings AS (PARTITION BY regexp_replace(lower(agency), '[^\pL\pN]', '', 'g') ORDER BY count(*) DESC, agency)
QUALIFY agency <> usual_agency
