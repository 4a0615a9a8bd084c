SELECT spec_file, image,
       concat_ws(',',
           if(regexp_matches(py_module, '[^\pZ\x09-\x0D\x1C-\x1F\x{85}]'), NULL, 'blank_module'),
           if(regexp_matches(image, '[^\pZ\x09-\x0D\x1C-\x1F\x{85}]'), NULL, 'blank_image'),
           if(sharing > 1, 'shared_image', NULL),
           if(setting <> '', NULL, 'no_table'),
           if(setting <> '' AND NOT regexp_full_match(setting, '[a-z0-9_]+\.[a-z0-9_]+'),
               'bad_table', NULL)
       ) AS problems,
       (SELECT count(*) FROM job_events WHERE image = specs.image) AS deliveries,
       (SELECT count(DISTINCT job_id) FROM job_events WHERE image = specs.image) AS jobs
FROM specs
