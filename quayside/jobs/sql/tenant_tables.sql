SELECT split_part(target_table, '.', 1) AS database_name,
       split_part(target_table, '.', 2) AS table_name,
       deliveries, count(name) AS row_count, count(DISTINCT job_id) AS jobs
FROM (SELECT target_table, count(*) AS deliveries FROM sound_quality GROUP BY ALL)
LEFT JOIN last_rows USING (target_table)
GROUP BY target_table, deliveries
