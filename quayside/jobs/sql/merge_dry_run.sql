WITH effects AS (
    SELECT target_table,
           CASE WHEN count(incoming.row_id) = 0 THEN 'unmatched'
                WHEN count(incoming.row_id) > 1 THEN 'conflicting'
                WHEN bool_or(held.result IS DISTINCT FROM incoming.result) THEN 'changed'
                WHEN bool_or(held.job_id IS DISTINCT FROM incoming.job_id) THEN 'restamped'
                ELSE 'identical' END AS effect
    FROM held LEFT JOIN incoming USING (target_table, name)
    GROUP BY target_table, held.row_id
    UNION ALL
    SELECT target_table, 'to_insert' FROM incoming ANTI JOIN held USING (target_table, name)
)
SELECT target_table,
       count(*) FILTER (effect = 'to_insert') AS to_insert,
       count(*) FILTER (effect = 'unmatched') AS unmatched,
       count(*) FILTER (effect = 'conflicting') AS conflicting,
       count(*) FILTER (effect = 'identical') AS identical,
       count(*) FILTER (effect = 'restamped') AS restamped,
       count(*) FILTER (effect = 'changed') AS changed,
       conflicting = 0 AS would_succeed
FROM effects
GROUP BY target_table
