SELECT *, CASE WHEN stored_rows <> replica_rows THEN 'count_mismatch'
               WHEN only_stored + only_replica + differing_pairs > 0 THEN 'value_mismatch'
               ELSE 'equal' END AS verdict
FROM (
    SELECT target_table,
           count(*) FILTER (kind = 'stored') AS stored_rows,
           count(*) FILTER (kind = 'replica') AS replica_rows,
           count(*) FILTER (kind = 'only_stored') AS only_stored,
           count(*) FILTER (kind = 'only_replica') AS only_replica,
           count(*) FILTER (kind = 'cell') AS differing_pairs
    FROM (
        SELECT target_table, name, occurrence, side AS kind FROM numbered WHERE side <> 'updates'
        UNION
        SELECT target_table, name, occurrence, kind FROM differences
    )
    GROUP BY ALL
)
