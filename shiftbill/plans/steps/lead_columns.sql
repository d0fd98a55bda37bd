-- uses: drop_helper_columns
SELECT building, department, agency, last_name, first_name, job_position,
       * EXCLUDE (building, department, agency, last_name, first_name, job_position)
FROM drop_helper_columns
