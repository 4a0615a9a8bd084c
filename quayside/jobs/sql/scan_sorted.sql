SELECT *, rank() OVER (PARTITION BY target_table ORDER BY name NULLS FIRST) AS position
FROM genome_quality
ORDER BY target_table, position
