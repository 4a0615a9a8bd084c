SELECT target_table, rows IS NULL AS created, coalesce(asked, 0) AS requests,
       coalesce(rows, 0) AS row_count, 15 AS column_count
FROM (SELECT target_table, count(*) AS rows FROM genome_quality GROUP BY ALL)
FULL JOIN (
    SELECT target_table, count(*) AS asked
    FROM routed SEMI JOIN delivery_files USING (delivery_id)
    WHERE py_module = 'importers.genome_quality' AND target_table IS NOT NULL
    GROUP BY ALL
) USING (target_table)
