SELECT *, 'kept' AS outcome FROM genome_quality
UNION ALL
SELECT *, 'inserted' FROM quality_updates ANTI JOIN genome_quality USING (target_table, name)
