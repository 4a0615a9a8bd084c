SELECT job_id, column_name, count(text) AS filled_cells, count(*) FILTER (lost) AS lost_cells,
       first(text ORDER BY file, line_no) FILTER (lost) AS first_lost
FROM (SELECT DISTINCT job_id, file FROM listed_reports) JOIN measure_cells USING (file)
GROUP BY ALL
HAVING lost_cells > 0
