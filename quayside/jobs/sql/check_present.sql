SELECT delivery_id, field, field || ' is required' AS message
FROM (
    SELECT delivery_id, len(job_id) AS job_id, len(outputs) AS outputs,
           len(namespace_prefix) AS namespace_prefix, len(image) AS image,
           len(image_digest) AS image_digest, input_file_count, output_file_count,
           len(completion_time) AS completion_time
    FROM job_events
) UNPIVOT INCLUDE NULLS (size FOR field IN (COLUMNS(* EXCLUDE (delivery_id))))
WHERE coalesce(size, 0) = 0
