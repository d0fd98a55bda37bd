-- Time is cut at every punch and every full hour, and a piece counts if any record covers it.
-- uses: clocked_spans
WITH spans AS (
    SELECT building, (employee_no, name_key) AS person, began, ended,
           unnest(range(date_trunc('hour', began), ended, INTERVAL 1 HOUR)) AS hour_start
    FROM clocked_spans
    WHERE ended <= began + INTERVAL 24 HOUR
), punches AS (
    SELECT building, person, hour_start, greatest(began, hour_start) AS moment, 1 AS change FROM spans
    UNION ALL
    SELECT building, person, hour_start, least(ended, hour_start + INTERVAL 1 HOUR), -1 FROM spans
), pieces AS (
    SELECT *, sum(change) OVER in_order AS open_records,
           date_diff('second', moment, lead(moment) OVER in_order) AS seconds
    FROM punches
    WINDOW in_order AS (PARTITION BY building, person, hour_start ORDER BY moment)
)
SELECT building, hour_start, count(DISTINCT person) AS people, sum(seconds)::BIGINT AS person_seconds
FROM pieces
WHERE open_records > 0
GROUP BY ALL
