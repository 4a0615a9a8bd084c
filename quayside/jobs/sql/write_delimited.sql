SELECT * REPLACE (
    nullif(name, '') AS name,
    nullif(job_id, '') AS job_id,
    nullif(completeness_model_used, '') AS completeness_model_used,
    nullif(additional_notes, '') AS additional_notes
)
FROM genome_quality
