SELECT delivery_id, job_id,
       concat_ws(',',
           if(regexp_matches(job_id, '[^\pZ\x09-\x0D\x1C-\x1F\x{85}]'), NULL, 'blank_job'),
           if(regexp_matches(namespace_prefix, '[^\pZ\x09-\x0D\x1C-\x1F\x{85}]'), NULL,
               'blank_prefix'),
           if(regexp_matches(image, '[^\pZ\x09-\x0D\x1C-\x1F\x{85}]'), NULL, 'blank_image'),
           if(regexp_matches(concat(job_id, namespace_prefix, image), '[^\pL\pM\pN\pP\pS\pZ]'),
              'control_char', NULL),
           if(len(outputs) > 0, NULL, 'no_outputs'),
           if(input_file_count >= 1, NULL, 'input_count'),
           if(output_file_count = coalesce(len(outputs), 0), NULL, 'output_count'),
           if(completed_at IS NULL, 'no_instant', NULL)
       ) AS problems,
       problems = '' AS valid
FROM timed_events
