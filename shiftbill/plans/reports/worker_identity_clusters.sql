WITH RECURSIVE links AS (
    SELECT DISTINCT employee_no, nullif(replace(lower(name), ' ', ''), '') AS name_key
    FROM (SELECT employee_no, first_name || last_name AS name FROM west_attendance
          UNION ALL SELECT employee_no, full_name FROM west_rates)
    WHERE employee_no <> 'US000000000'
), neighbours AS (
    SELECT DISTINCT this.employee_no AS reached, other.employee_no AS neighbour
    FROM links AS this JOIN links AS other USING (name_key)
), reach AS (
    SELECT employee_no, employee_no AS reached FROM links
    UNION
    SELECT employee_no, neighbour FROM reach JOIN neighbours USING (reached)
), clusters AS (
    SELECT employee_no, min(reached) AS cluster_id, count(*) AS badges FROM reach GROUP BY ALL
), names AS (
    SELECT cluster_id, count(DISTINCT name_key) AS name_keys FROM clusters NATURAL JOIN links GROUP BY ALL
)
SELECT employee_no, cluster_id, badges, name_keys FROM clusters NATURAL JOIN names
