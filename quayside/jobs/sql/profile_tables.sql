SELECT target_table, column_name, count(*) - count(number) AS null_count,
       count(number) - count(finite) AS nonfinite_count, count(finite) AS finite_count,
       count(DISTINCT finite) AS distinct_count,
       min(finite) AS min_value, max(finite) AS max_value, avg(finite) AS mean_value
FROM (SELECT *, if(isfinite(number), number, NULL) AS finite FROM numbered_cells)
WHERE side = 'stored'
    AND column_name NOT IN ('job_id', 'completeness_model_used', 'additional_notes')
GROUP BY ALL
