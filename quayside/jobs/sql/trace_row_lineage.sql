SELECT target_table, name, job_id,
       CASE WHEN job_id IS NULL THEN 'no_job' WHEN delivery_id IS NULL THEN 'unknown_job'
            ELSE 'traced' END AS status,
       image_digest, completed_at, version_label, withdrawn
FROM genome_quality
LEFT JOIN (
    SELECT * FROM timed_events
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY delivered_at, delivery_id) = 1
) USING (job_id)
LEFT JOIN image_versions USING (image_digest)
