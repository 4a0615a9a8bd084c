WITH pairs AS (
    SELECT held.target_table, held.row_id, incoming.row_id AS source_id,
           incoming.job_id AS new_job_id, incoming.result AS new_result
    FROM held JOIN incoming USING (target_table, name, job_id)
),
refused AS (SELECT target_table FROM pairs GROUP BY target_table, row_id HAVING count(*) > 1),
merged AS (
    SELECT target_table, name, job_id, result, 'kept' AS outcome
    FROM held ANTI JOIN pairs USING (row_id)
    UNION ALL
    SELECT target_table, name, new_job_id, new_result, 'replaced'
    FROM held JOIN pairs USING (target_table, row_id)
    UNION ALL
    SELECT target_table, name, job_id, result, 'inserted'
    FROM incoming
    WHERE row_id NOT IN (SELECT source_id FROM pairs)
)
SELECT target_table, name, job_id, unnest(result), outcome
FROM merged ANTI JOIN refused USING (target_table)
UNION ALL
SELECT target_table, name, job_id, unnest(result), 'refused'
FROM held SEMI JOIN refused USING (target_table)
