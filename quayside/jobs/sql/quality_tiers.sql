SELECT target_table, tier, count(*) AS genomes,
       count(*) / sum(count(*)) OVER (PARTITION BY target_table) AS share,
       avg(completeness::DOUBLE) FILTER (tier <> 'unknown') AS mean_completeness,
       avg(contamination::DOUBLE) FILTER (tier <> 'unknown') AS mean_contamination
FROM (
    SELECT *, CASE WHEN (isfinite(completeness) AND isfinite(contamination)) IS NOT TRUE
               THEN 'unknown'
                   WHEN completeness > 90 AND contamination < 5 THEN 'high'
                   WHEN completeness >= 50 AND contamination < 10 THEN 'medium' ELSE 'low' END
                       AS tier
    FROM genome_quality
)
GROUP BY target_table, tier
