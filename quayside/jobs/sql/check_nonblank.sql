SELECT target_table, name, job_id,
       nullif(regexp_extract(name, inner_text, 1), '') AS stripped_name,
       nullif(regexp_extract(additional_notes, inner_text, 1), '') AS stripped_notes,
       if(stripped_name IS NULL, 'name is required', NULL) AS message
FROM (
    SELECT *, '(?s)^[\pZ\x09-\x0D\x1C-\x1F\x{85}]*(.*?)[\pZ\x09-\x0D\x1C-\x1F\x{85}]*$'
               AS inner_text
    FROM genome_quality
)
