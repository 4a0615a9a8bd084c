WITH versioned AS (
    SELECT delivered_rows.*, version_label, lacking,
           [c FOR c IN coalesce(absent_columns, []) IF c <> 'Name'] AS absent
    FROM delivered_rows JOIN headers USING (file) LEFT JOIN image_versions USING (image_digest)
    WHERE status IN ('sound', 'missing_columns')
),
passed AS (
    SELECT * FROM versioned
    WHERE list_has_all(absent, lacking)
    QUALIFY count(DISTINCT name) OVER (PARTITION BY delivery_id) = row_count
)
SELECT target_table, name, job_id,
       if('Completeness' IN absent, NULL, result.completeness) AS completeness,
       if('Contamination' IN absent, NULL, result.contamination) AS contamination,
       if('Completeness_Model_Used' IN absent, NULL, result.completeness_model_used)
           AS completeness_model_used,
       if('Translation_Table_Used' IN absent, NULL, result.translation_table_used)
           AS translation_table_used,
       if('Coding_Density' IN absent, NULL, result.coding_density) AS coding_density,
       if('Contig_N50' IN absent, NULL, result.contig_n50) AS contig_n50,
       if('Average_Gene_Length' IN absent, NULL, result.average_gene_length) AS average_gene_length,
       if('Genome_Size' IN absent, NULL, result.genome_size) AS genome_size,
       if('GC_Content' IN absent, NULL, result.gc_content) AS gc_content,
       if('Total_Coding_Sequences' IN absent, NULL, result.total_coding_sequences)
           AS total_coding_sequences,
       if('Total_Contigs' IN absent, NULL, result.total_contigs) AS total_contigs,
       if('Max_Contig_Length' IN absent, NULL, result.max_contig_length) AS max_contig_length,
       if('Additional_Notes' IN absent, NULL, result.additional_notes) AS additional_notes,
       version_label
FROM passed
QUALIFY arrival = max(arrival) OVER (PARTITION BY target_table, name)
