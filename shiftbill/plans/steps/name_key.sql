SELECT source_row, full_name, replace(lower(full_name), ' ', '') AS name_key FROM east_timesheets
