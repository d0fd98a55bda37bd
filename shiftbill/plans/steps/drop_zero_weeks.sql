-- uses: weekly_total
SELECT * FROM weekly_total AS weeks WHERE weeks.weekly_total <> 0
