SELECT timezone('UTC', completed_at)::DATE AS completion_day, image, count(*) AS jobs,
       sum(greatest(coalesce(input_file_count, 0), 0))::BIGINT AS input_files,
       count(*) FILTER (epoch_us(delivered_at) - epoch_us(completed_at) > 3600000000) AS late_jobs
FROM (
    SELECT * FROM timed_events
    WHERE completed_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY delivered_at, delivery_id) = 1
)
GROUP BY ALL
