SELECT source_row, first_name, last_name, replace(lower(first_name || last_name), ' ', '') AS name_key
FROM rounded_timesheets
