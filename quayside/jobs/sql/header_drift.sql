SELECT image_digest, array_to_string(headers.header, '|') AS header,
       CASE WHEN len(lacking) > 0 THEN 'incomplete' WHEN len(headers.header) > 14 THEN 'extended'
            WHEN headers.header = wanted THEN 'standard' ELSE 'reordered' END AS layout,
       count(DISTINCT file) AS files, count(DISTINCT job_id) AS jobs,
       min(delivered_at) AS first_seen, max(delivered_at) AS last_seen
FROM listed_reports JOIN headers USING (file)
GROUP BY 1, 2, 3
