SELECT source_row, warehouse_no, building FROM west_attendance LEFT JOIN warehouse_codes USING (warehouse_no)
