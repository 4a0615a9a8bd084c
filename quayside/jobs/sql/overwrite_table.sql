SELECT * FROM quality_updates
UNION ALL
SELECT * FROM genome_quality ANTI JOIN quality_updates USING (target_table)
