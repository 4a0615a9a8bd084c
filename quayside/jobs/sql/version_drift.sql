WITH results AS (
    SELECT target_table, name, result.genome_size, image_digest,
           result.completeness::DOUBLE AS completeness,
           result.contamination::DOUBLE AS contamination
    FROM sound_rows
    WHERE isfinite(result.completeness) AND isfinite(result.contamination)
    QUALIFY arrival = max(arrival) OVER (PARTITION BY target_table, name, result.genome_size,
        image_digest)
)
SELECT a.image_digest AS digest_a, b.image_digest AS digest_b, count(*) AS genomes,
       avg(a.completeness) AS completeness_a, avg(b.completeness) AS completeness_b,
       avg(a.contamination) AS contamination_a, avg(b.contamination) AS contamination_b,
       count(*) FILTER (abs(a.completeness - b.completeness) > 5) AS moved
FROM results a JOIN results b USING (target_table, name, genome_size)
WHERE a.image_digest < b.image_digest
GROUP BY ALL
