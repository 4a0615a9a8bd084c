WITH refused AS (SELECT delivery_id FROM delivery_files JOIN measure_cells USING (file) WHERE lost),
won AS (
    SELECT * FROM sound_rows ANTI JOIN refused USING (delivery_id)
    QUALIFY arrival = max(arrival) OVER (PARTITION BY target_table, name)
)
SELECT target_table, name, coalesce(won.job_id, held.job_id) AS job_id,
       unnest(coalesce(won.result, held.result))
FROM held FULL JOIN won USING (target_table, name)
