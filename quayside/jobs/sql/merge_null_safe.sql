SELECT *, 'kept' AS outcome FROM genome_quality
UNION ALL
SELECT *, 'inserted'
FROM quality_updates s ANTI JOIN genome_quality t
  ON s.target_table = t.target_table AND s.name IS NOT DISTINCT FROM t.name
 AND s.job_id IS NOT DISTINCT FROM t.job_id
