WITH versioned AS (
    SELECT delivered_rows.* EXCLUDE (name), version_label,
           if(lacking = [], name, nullif(cells[list_position(header, 'name')], '')) AS name
    FROM delivered_rows
    JOIN headers USING (file)
    JOIN split_lines USING (file, line_no)
    LEFT JOIN image_versions USING (image_digest)
    WHERE status IN ('sound', 'missing_columns') AND (lacking = [] OR (
        lacking = ['Name'] AND version_label IS NOT NULL
        AND [cell FOR cell IN header IF cell IN ('name', 'Name')] = ['name']))
),
passed AS (
    SELECT * FROM versioned QUALIFY count(DISTINCT name) OVER (PARTITION BY delivery_id) = row_count
),
teams AS (
    SELECT spec_file, [entry FOR entry IN importer_meta IF entry.key = 'team'][1].value AS team
    FROM importer_specs
)
SELECT * REPLACE (
    if(version_label = '1.2.0', (contamination::DOUBLE / 1.7::DOUBLE)::FLOAT, contamination)
        AS contamination)
FROM (
    SELECT target_table, name, job_id, unnest(result), version_label, team
    FROM passed JOIN teams USING (spec_file)
    QUALIFY arrival = max(arrival) OVER (PARTITION BY target_table, name)
)
