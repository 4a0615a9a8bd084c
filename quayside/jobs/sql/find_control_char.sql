-- This regex engine leaves unassigned code points out of category C, so the others are listed.
SELECT target_table, name, job_id,
       if(clean_name = name, -1, length(clean_name))::INTEGER AS name_position,
       if(clean_notes = additional_notes, -1, length(clean_notes))::INTEGER AS notes_position
FROM (
    SELECT *, regexp_extract(name, '^[\pL\pM\pN\pP\pS\pZ]*') AS clean_name,
           regexp_extract(additional_notes, '^[\pL\pM\pN\pP\pS\pZ\t\n]*') AS clean_notes
    FROM genome_quality
)
