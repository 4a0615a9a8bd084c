SELECT file, coalesce(array_to_string(missing, ','), '') AS missing_columns,
       len(missing)::INTEGER AS missing_count,
       coalesce(len([cell FOR cell IN header IF cell NOT IN wanted]), 0)::INTEGER AS extra_count,
       len(missing) = 0 AS passes
FROM (
    SELECT *, coalesce(lacking, (SELECT wanted FROM declared WHERE is_report)) AS missing
    FROM stored_files LEFT JOIN headers USING (file)
    WHERE ends_with(file, 'quality_report.tsv')
)
