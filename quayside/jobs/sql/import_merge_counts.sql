WITH writes AS (
    SELECT delivery_id, job_id,
           lag(job_id) OVER (PARTITION BY target_table, name ORDER BY arrival) AS writer_before,
           coalesce(jobs, []) AS starting_jobs
    FROM sound_rows
    LEFT JOIN (SELECT target_table, name, list(job_id) AS jobs FROM held GROUP BY ALL)
        USING (target_table, name)
),
effects AS (
    SELECT delivery_id,
           count(*) FILTER (writer_before IS NULL AND len(starting_jobs) = 0) AS inserted,
           sum(if(writer_before IS NULL, len(starting_jobs), greatest(len(starting_jobs), 1)))
               AS replaced,
           sum(CASE WHEN writer_before IS NULL
                    THEN len([job FOR job IN starting_jobs IF job IS DISTINCT FROM job_id])
                    WHEN writer_before <> job_id THEN greatest(len(starting_jobs), 1) END)
                        AS taken_over
    FROM writes
    GROUP BY ALL
)
SELECT delivery_id, job_id, target_table, row_count AS source_rows,
       coalesce(inserted, 0) AS inserted_rows,
       coalesce(replaced, 0)::BIGINT AS replaced_rows,
       coalesce(taken_over, 0)::BIGINT AS taken_over_rows,
       (SELECT count(*) FROM held WHERE target_table = delivery.target_table)
           + (sum(coalesce(inserted, 0)) OVER (PARTITION BY target_table ORDER BY arrival))::BIGINT
               AS table_rows
FROM sound_quality delivery LEFT JOIN effects USING (delivery_id)
