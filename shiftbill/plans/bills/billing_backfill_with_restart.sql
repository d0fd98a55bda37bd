-- uses: all_bill_rows
SELECT bill_type, week_start,
       count(*) FILTER (row_type = 'detail') AS detail_rows,
       count(*) FILTER (row_type = 'subtotal') AS subtotal_rows,
       max(weekly_total) FILTER (row_type = 'total') AS hours,
       max(amount) FILTER (row_type = 'total') AS billed,
       if(week_start < DATE '2024-01-01', 1, 2) AS run_no
FROM all_bill_rows
GROUP BY bill_type, week_start
