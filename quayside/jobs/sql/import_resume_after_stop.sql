SELECT target_table, name, job_id, unnest(result),
       CASE WHEN delivered_at IS NULL THEN 'untouched'
            WHEN delivered_at < TIMESTAMPTZ '2025-02-15 00:00:00+00' THEN 'before_stop'
            ELSE 'after_stop' END AS arrived
FROM imported
