SELECT file, size_bytes, modified_at,
       CASE WHEN ends_with(file, 'quality_report.tsv') THEN 'report'
            WHEN ends_with(file, 'taxonomy_calls.csv') THEN 'call_file' ELSE 'other' END AS kind,
       if(kind = 'other', NULL, count(line_no)) AS data_rows
FROM stored_files ANTI JOIN manifest_entries USING (file) LEFT JOIN text_rows USING (file)
GROUP BY file, size_bytes, modified_at
