WITH assessed AS (
    SELECT namespace_prefix, name, job_id, result.completeness, result.contamination
    FROM sound_rows
    QUALIFY arrival = max(arrival) OVER (PARTITION BY namespace_prefix, name)
),
called AS (
    SELECT namespace_prefix, name, species
    FROM sound_calls
    QUALIFY arrival = min(arrival) OVER (PARTITION BY namespace_prefix, name)
)
SELECT namespace_prefix, species, name, job_id, completeness, contamination,
       completeness::DOUBLE - 5 * contamination::DOUBLE AS score,
       count(*) OVER (PARTITION BY namespace_prefix, species) AS candidates
FROM assessed JOIN called USING (namespace_prefix, name)
WHERE species IS NOT NULL AND isfinite(completeness) AND isfinite(contamination)
QUALIFY row_number() OVER (PARTITION BY namespace_prefix, species ORDER BY score DESC, name) = 1
