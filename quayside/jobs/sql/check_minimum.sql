WITH cells AS (
    SELECT target_table, name, job_id, field, found::DOUBLE AS found, 0 AS minimum
    FROM genome_quality UNPIVOT INCLUDE NULLS (
        found FOR field IN (completeness, contamination, coding_density, average_gene_length,
            gc_content)
    )
    UNION ALL
    SELECT target_table, name, job_id, field, found, 1
    FROM genome_quality UNPIVOT INCLUDE NULLS (
        found FOR field IN (translation_table_used, contig_n50, genome_size, total_coding_sequences,
                            total_contigs, max_contig_length)
    )
)
SELECT * EXCLUDE (minimum),
       field || if(found IS NULL, ' is required', ' must be >= ' || minimum) AS message
FROM cells
WHERE found IS NULL OR found < minimum
