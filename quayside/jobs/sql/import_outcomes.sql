SELECT delivery_id, job_id, status,
       if(suffix IS NULL, NULL, file_count) AS file_count,
       if(status IN ('missing_file', 'mixed_headers', 'missing_columns', 'bad_names', 'sound'),
          target_table, NULL) AS target_table,
       if(status IN ('bad_names', 'sound'), row_count, NULL) AS row_count
FROM screened
