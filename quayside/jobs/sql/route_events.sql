SELECT delivery_id, job_id, route AS status, spec_file, py_module, target_table, version_label
FROM routed LEFT JOIN image_versions USING (image_digest)
