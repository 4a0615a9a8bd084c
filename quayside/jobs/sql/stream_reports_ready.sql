SELECT delivery_id, job_id, count(*) AS reports, count(modified_at) AS in_time,
       CASE WHEN in_time < reports THEN 'timed_out' WHEN max(modified_at) > delivered_at
           THEN 'waited'
            ELSE 'ready' END AS status,
       if(in_time = reports, greatest(delivered_at, max(modified_at)), NULL) AS ready_at
FROM listed_reports listed
LEFT JOIN stored_files written
    ON written.file = listed.file AND epoch_us(modified_at) - epoch_us(delivered_at) <= 3600000000
GROUP BY delivery_id, job_id, delivered_at
