-- uses: clocked_spans
SELECT this.source_row, employee_no, name_key, this.building,
       other.source_row AS other_row, other.building AS other_building,
       date_diff('second', this.began, least(this.ended, other.ended)) AS overlap_seconds
FROM clocked_spans AS this JOIN clocked_spans AS other USING (employee_no, name_key)
WHERE (other.began, other.source_row) < (this.began, this.source_row) AND this.began < other.ended
QUALIFY 1 = row_number() OVER (PARTITION BY this.source_row ORDER BY other.ended DESC, other.source_row)
