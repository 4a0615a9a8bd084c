WITH addressed AS (
    SELECT py_module, target_table,
           count(*) FILTER (status = 'sound') AS imported,
           count(*) FILTER (status <> 'sound') AS failed,
           sum(if(status = 'sound', row_count, 0))::BIGINT AS rows_read
    FROM screened
    WHERE status IN ('sound', 'missing_file', 'mixed_headers', 'missing_columns', 'bad_names')
    GROUP BY ALL
)
SELECT *,
       (SELECT count(*) FROM held WHERE target_table = a.target_table) AS rows_before,
       (SELECT count(*) FROM imported WHERE target_table = a.target_table) AS rows_after
FROM addressed a
WHERE py_module = 'importers.genome_quality'
UNION ALL
SELECT *, 0, (SELECT count(DISTINCT name) FROM sound_calls WHERE target_table = a.target_table)
FROM addressed a
WHERE py_module = 'importers.taxonomy'
