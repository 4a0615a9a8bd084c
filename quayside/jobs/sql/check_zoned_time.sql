SELECT delivery_id,
       CASE WHEN coalesce(completion_time, '') = '' THEN 'missing'
            WHEN completed_at IS NOT NULL THEN 'ok'
            WHEN local_day IS NOT NULL AND zone = '' THEN 'naive' ELSE 'invalid' END AS status,
       completed_at, if(completed_at IS NULL, NULL, zone_offset) AS offset_minutes
FROM timed_events
