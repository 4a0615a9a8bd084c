SELECT target_table,
       (SELECT count(*) FROM held WHERE target_table = t.target_table) AS rows_before,
       (SELECT count(*) FROM imported WHERE target_table = t.target_table) AS rows_after_import,
       (SELECT count(*) FROM imported WHERE target_table = t.target_table) AS rows_after_replay,
       (SELECT count(*) FROM sound_rows WHERE target_table = t.target_table) AS rows_replayed,
       (SELECT count(DISTINCT job_id) FROM imported WHERE target_table = t.target_table)
           AS jobs_after_replay,
       0::BIGINT AS rows_changed
FROM (SELECT target_table FROM held UNION SELECT target_table FROM sound_quality) t
