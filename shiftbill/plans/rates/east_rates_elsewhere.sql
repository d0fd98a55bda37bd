-- uses: east_hours, east_card
SELECT building, name_key, rate_building, count(*) AS sheet_rows, coalesce(sum(weekly_total), 0) AS hours, rate_row
FROM (SELECT * FROM east_hours ANTI JOIN east_card USING (building, name_key))
JOIN (SELECT name_key, building AS rate_building, min(rate_row) AS rate_row FROM east_card GROUP BY ALL)
     USING (name_key)
WHERE rate_building IS NOT NULL
GROUP BY ALL
