SELECT *, min(name) OVER assembly AS first_name, count(*) OVER assembly AS name_count
FROM (
    SELECT DISTINCT target_table, genome_size, total_contigs, contig_n50, max_contig_length, name
    FROM genome_quality
    WHERE name IS NOT NULL
      AND genome_size >= 1 AND total_contigs >= 1 AND contig_n50 >= 1 AND max_contig_length >= 1
)
WINDOW assembly AS (PARTITION BY target_table, genome_size, total_contigs, contig_n50,
    max_contig_length)
QUALIFY name_count > 1
