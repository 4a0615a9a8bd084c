WITH well_named AS (
    SELECT * FROM delivered_rows
    WHERE status IN ('sound', 'bad_names') AND name IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY delivery_id, name) = 1
),
won AS (
    SELECT * FROM well_named
    ANTI JOIN (SELECT * FROM measure_cells WHERE lost) USING (file, line_no)
    QUALIFY arrival = max(arrival) OVER (PARTITION BY target_table, name)
)
SELECT target_table, name, coalesce(won.job_id, held.job_id) AS job_id,
       unnest(coalesce(won.result, held.result))
FROM held FULL JOIN won USING (target_table, name)
