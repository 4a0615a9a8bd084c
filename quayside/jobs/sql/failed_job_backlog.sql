WITH failed AS (
    SELECT *, count(*) OVER (PARTITION BY job_id) AS failed_deliveries
    FROM screened
    WHERE suffix IS NOT NULL AND status <> 'sound'
    QUALIFY arrival = max(arrival) OVER (PARTITION BY job_id)
)
SELECT job_id, failed_deliveries, delivery_id AS last_delivery_id, delivered_at AS last_failed_at,
       namespace_prefix, status AS last_fault,
       EXISTS (
           FROM screened later
           WHERE later.job_id = failed.job_id AND later.arrival > failed.arrival
               AND later.status = 'sound'
       ) AS recovered
FROM failed
