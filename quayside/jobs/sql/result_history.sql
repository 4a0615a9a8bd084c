SELECT target_table, name, job_id, unnest(result), row_number() OVER by_arrival AS version,
       delivered_at AS valid_from, lead(delivered_at) OVER by_arrival AS valid_to
FROM (
    SELECT * FROM sound_rows
    WINDOW by_arrival AS (PARTITION BY target_table, name ORDER BY arrival)
    QUALIFY job_id IS DISTINCT FROM lag(job_id) OVER by_arrival
         OR result IS DISTINCT FROM lag(result) OVER by_arrival
)
WINDOW by_arrival AS (PARTITION BY target_table, name ORDER BY arrival)
