-- A record opens a shift unless one that began earlier ends less than an hour before it.
-- uses: clocked_spans
WITH spans AS (
    SELECT * FROM clocked_spans WHERE ended <= began + INTERVAL 24 HOUR
), openings AS (
    SELECT DISTINCT employee_no, name_key, began AS shift_start
    FROM spans AS this
    ANTI JOIN spans AS other ON this.employee_no = other.employee_no AND this.name_key = other.name_key
         AND other.began < this.began AND this.began < other.ended + INTERVAL 60 MINUTE
)
SELECT spans.employee_no, spans.name_key, shift_start, max(ended) AS shift_end, count(*) AS records,
       coalesce(sum(worked_hours), 0) AS hours
FROM spans
ASOF JOIN openings ON spans.employee_no = openings.employee_no AND spans.name_key = openings.name_key
     AND began >= shift_start
GROUP BY ALL
