SELECT file, line_no, name, job_id, unnest(result)
FROM (SELECT DISTINCT job_id, file FROM listed_reports) JOIN headers USING (file)
JOIN report_rows USING (file)
WHERE len(lacking) = 0
