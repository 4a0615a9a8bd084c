WITH inputs AS (
    SELECT job_id,
           regexp_replace(regexp_replace(split_part(input_file, '/', -1), '\.gz$', ''), '\.[^.]*$',
               '') AS name,
           count(DISTINCT input_file) AS files, min(input_file) AS input_file
    FROM job_inputs SEMI JOIN sound_quality USING (job_id)
    GROUP BY 1, 2
),
results AS (SELECT * FROM sound_rows SEMI JOIN last_sound_quality USING (delivery_id))
SELECT job_id, name, coalesce(files, 0) AS input_count, input_file,
       CASE WHEN delivery_id IS NULL THEN 'skipped' WHEN files IS NULL THEN 'no_input'
            WHEN files = 1 THEN 'linked' ELSE 'ambiguous' END AS status
FROM inputs FULL JOIN results USING (job_id, name)
