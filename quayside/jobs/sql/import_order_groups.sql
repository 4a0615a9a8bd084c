WITH RECURSIVE writers AS (
    SELECT DISTINCT job_id, min(job_id) OVER (PARTITION BY target_table, name) AS other
    FROM sound_rows
),
links AS (SELECT job_id, other FROM writers UNION SELECT other, job_id FROM writers),
reached AS (
    SELECT job_id, job_id AS origin
    FROM sound_quality ANTI JOIN (SELECT * FROM links WHERE other < job_id) USING (job_id)
    UNION
    SELECT other, origin FROM reached JOIN links USING (job_id) WHERE origin < other
)
SELECT job_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_jobs
FROM reached
GROUP BY job_id
