SELECT delivery_id, job_id, file, count(file) AS times_listed,
       if(file IS NULL, 'no_files', 'selected') AS status
FROM job_events
LEFT JOIN (SELECT delivery_id, file FROM manifest_entries
    WHERE ends_with(file, 'quality_report.tsv'))
    USING (delivery_id)
GROUP BY delivery_id, job_id, file
