WITH per_job AS (
    SELECT job_id, first(namespace_prefix ORDER BY delivered_at, delivery_id) AS namespace_prefix,
           count(*) AS sent, epoch_us(max(delivered_at)) - epoch_us(min(delivered_at)) AS span
    FROM job_events
    GROUP BY job_id
),
contents AS (
    SELECT job_id, count(*) AS variants
    FROM (SELECT DISTINCT * EXCLUDE (delivery_id, delivered_at) FROM job_events)
    GROUP BY job_id
)
SELECT namespace_prefix, count(*) AS jobs, sum(sent)::BIGINT AS deliveries,
       count(*) FILTER (sent > 1) AS resent_jobs, max(sent) AS most_deliveries,
       count(*) FILTER (variants > 1) AS changed_jobs, max(span) // 1000000 AS longest_span_seconds
FROM per_job JOIN contents USING (job_id)
GROUP BY ALL
