WITH chosen AS (
    SELECT * FROM sound_quality ORDER BY input_file_count DESC NULLS LAST, arrival LIMIT 1
),
before AS (SELECT * FROM held SEMI JOIN chosen USING (target_table)),
won AS (SELECT * FROM sound_rows SEMI JOIN chosen USING (delivery_id))
SELECT target_table, name, coalesce(won.job_id, before.job_id) AS job_id,
       unnest(coalesce(won.result, before.result)),
       CASE WHEN delivery_id IS NULL THEN 'kept' WHEN row_id IS NULL THEN 'inserted'
            ELSE 'replaced' END AS outcome
FROM before FULL JOIN won USING (target_table, name)
