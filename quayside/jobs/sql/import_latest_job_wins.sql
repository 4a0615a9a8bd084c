SELECT target_table, name, job_id, unnest(result), completed_at
FROM sound_rows
QUALIFY row_number() OVER (
    PARTITION BY target_table, name ORDER BY completed_at DESC NULLS LAST, job_id DESC, arrival DESC
) = 1
