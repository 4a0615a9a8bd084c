SELECT target_table, name, job_id, unnest(result),
       count(*) OVER (PARTITION BY target_table, name) AS copies
FROM numbered
LEFT JOIN (SELECT job_id, max(arrival) AS arrival FROM routed GROUP BY ALL) USING (job_id)
WHERE side = 'stored' AND name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY target_table, name ORDER BY arrival DESC NULLS LAST,
    occurrence DESC) = 1
