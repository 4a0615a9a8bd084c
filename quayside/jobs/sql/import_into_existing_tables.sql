SELECT target_table, name, job_id AS source_job, unnest(result)
FROM imported
WHERE target_table IN (SELECT target_table FROM genome_quality)
