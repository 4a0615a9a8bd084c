WITH newest AS (
    SELECT * FROM sound_rows
    WHERE completed_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY target_table, name ORDER BY completed_at DESC,
        job_id DESC) = 1
)
SELECT target_table, name, holder.job_id AS holder_job_id,
       holder.completed_at AS holder_completed_at,
       newest.job_id AS newest_job_id, newest.completed_at AS newest_completed_at,
       CASE WHEN EXISTS (
           FROM sound_rows earlier
           WHERE earlier.target_table = holder.target_table AND earlier.name = holder.name
             AND earlier.job_id = holder.job_id AND earlier.arrival < holder.arrival
       ) THEN 'redelivery' ELSE 'late_arrival' END AS cause
FROM last_rows holder JOIN newest USING (target_table, name)
WHERE holder.completed_at < newest.completed_at AND holder.job_id <> newest.job_id
