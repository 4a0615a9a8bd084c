WITH won AS (
    SELECT * FROM sound_rows
    QUALIFY arrival = max(arrival) OVER (PARTITION BY target_table, name, job_id)
)
SELECT target_table, name, job_id, unnest(coalesce(won.result, held.result))
FROM held FULL JOIN won USING (target_table, name, job_id)
