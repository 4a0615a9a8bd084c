WITH distrusted AS (
    SELECT job_id FROM job_events JOIN image_versions USING (image_digest) WHERE withdrawn
),
remaining AS (SELECT * FROM held ANTI JOIN distrusted USING (job_id)),
won AS (
    SELECT * FROM sound_rows ANTI JOIN distrusted USING (job_id)
    QUALIFY arrival = max(arrival) OVER (PARTITION BY target_table, name)
)
SELECT target_table, name, coalesce(won.job_id, remaining.job_id) AS job_id,
       unnest(coalesce(won.result, remaining.result))
FROM remaining FULL JOIN won USING (target_table, name)
