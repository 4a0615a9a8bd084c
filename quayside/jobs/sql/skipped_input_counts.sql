SELECT job_id, target_table, input_file_count, row_count AS result_rows,
       if(input_file_count >= 1, input_file_count - row_count, NULL) AS shortfall,
       CASE sign(shortfall) WHEN 1 THEN 'skipped' WHEN 0 THEN 'complete' WHEN -1 THEN 'surplus'
            ELSE 'unknown' END AS verdict
FROM last_sound_quality
