SELECT target_table, name, count(DISTINCT job_id) AS jobs,
       count(DISTINCT result.genome_size) AS sizes,
       min(result.genome_size) AS min_size, max(result.genome_size) AS max_size
FROM sound_rows
WHERE result.genome_size >= 1
GROUP BY ALL
HAVING jobs > 1 AND 100 * max_size::BIGINT > 101 * min_size::BIGINT
