SELECT target_table, name, job_id, unnest(result), delivery_id FROM imported
