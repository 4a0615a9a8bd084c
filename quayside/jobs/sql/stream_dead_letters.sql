SELECT delivery_id, job_id, if(diverted, 'dead_letter', py_module) AS queue,
       if(diverted, status, NULL) AS reason, if(diverted, NULL, target_table) AS target_table
FROM (
    SELECT *, status IN ('unrouted', 'ambiguous', 'unknown_module', 'no_files', 'no_table',
               'bad_target') AS diverted
    FROM screened
)
