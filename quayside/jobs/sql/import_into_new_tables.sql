SELECT target_table, name, job_id, unnest(result) FROM last_rows
