SELECT file, line_no, texts[1] AS name, texts[2] AS completeness, texts[3] AS contamination,
       texts[4] AS completeness_model_used, texts[5] AS translation_table_used,
       texts[6] AS coding_density, texts[7] AS contig_n50, texts[8] AS average_gene_length,
       texts[9] AS genome_size, texts[10] AS gc_content, texts[11] AS total_coding_sequences,
       texts[12] AS total_contigs, texts[13] AS max_contig_length, texts[14] AS additional_notes,
       cell_count::INTEGER AS cell_count
FROM text_rows
WHERE is_report
