SELECT job_id, delivery_id, delivered_at, namespace_prefix, image, completion_time,
       count(*) OVER (PARTITION BY job_id) - 1 AS repeats
FROM job_events
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY delivered_at, delivery_id) = 1
