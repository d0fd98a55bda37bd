WITH split AS (
    SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents WHERE text != ''
),
lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM split
),
windows AS (
    SELECT doc_id, place AS low, lead(place, 2) OVER along AS high,
           [line, lead(line) OVER along, lead(line, 2) OVER along] AS wording
    FROM lines
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    WINDOW along AS (PARTITION BY doc_id ORDER BY place)
),
later AS (
    SELECT * FROM windows
    WHERE high IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY wording ORDER BY doc_id, low) > 1
),
covered AS (
    SELECT DISTINCT doc_id, unnest(generate_series(low, high)) AS place, true AS removed FROM later
),
judged AS (
    SELECT *, removed AND lag(removed) OVER (PARTITION BY doc_id ORDER BY place) IS NULL AS opens
    FROM lines LEFT JOIN covered USING (doc_id, place)
)
SELECT doc_id, count(place) AS n_lines, count(removed) AS n_removed, count(*) FILTER (opens) AS n_spans,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (removed IS NULL), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
