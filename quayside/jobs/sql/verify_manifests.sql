SELECT job_id, file,
       CASE WHEN size_bytes IS NULL THEN 'missing'
            WHEN crc64nvme IS NULL OR count(claimed) = 0 THEN 'unverified'
            WHEN bool_or(claimed <> crc64nvme) THEN 'mismatch' ELSE 'ok' END AS status,
       size_bytes, modified_at > min(delivered_at) AS modified_after_event
FROM manifest_entries LEFT JOIN stored_files USING (file)
GROUP BY job_id, file, size_bytes, crc64nvme, modified_at
