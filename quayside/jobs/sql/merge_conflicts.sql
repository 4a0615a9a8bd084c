SELECT *, CASE WHEN name IS NULL THEN 'null_name' WHEN target_rows > 0 THEN 'blocks_merge'
               ELSE 'inserts_duplicates' END AS problem
FROM (
    SELECT target_table, name, count(*) AS source_rows, count(DISTINCT job_id) AS source_jobs,
           (SELECT count(*) FROM genome_quality t
               WHERE t.target_table = s.target_table AND t.name = s.name)
               AS target_rows
    FROM quality_updates s
    GROUP BY target_table, name
    HAVING name IS NULL OR count(*) > 1
)
