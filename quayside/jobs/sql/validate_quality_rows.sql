WITH flags AS (
    SELECT target_table, job_id,
           NOT regexp_matches(coalesce(name, ''), '[^\pZ\x09-\x0D\x1C-\x1F\x{85}]') AS blank,
           regexp_matches(coalesce(name, ''), '[^\pL\pM\pN\pP\pS\pZ]')
               OR regexp_matches(coalesce(additional_notes, ''), '[^\pL\pM\pN\pP\pS\pZ\t\n]')
                   AS control,
           [completeness, contamination, coding_density, average_gene_length, gc_content] AS floats,
           [translation_table_used, contig_n50, genome_size, total_coding_sequences, total_contigs,
            max_contig_length] AS ints,
           list_count(floats) + list_count(ints) < 11 AS missing,
           coalesce(list_min(floats) < 0 OR list_min(ints) < 1, false) AS below
    FROM genome_quality
)
SELECT target_table, job_id, count(*) AS total_rows,
       count(*) FILTER (blank) AS blank_name, count(*) FILTER (control) AS control_char,
       count(*) FILTER (missing) AS missing_measure, count(*) FILTER (below) AS below_minimum,
       count(*) FILTER (NOT (blank OR control OR missing OR below)) AS clean_rows
FROM flags
GROUP BY ALL
