-- Steps that the statements in this folder share, as one WITH list. They spell the rules out in
-- the most direct way, with a row for every delivery and data row.

-- The cells of every line of a report or call file that has content.
split_lines AS (
    SELECT file, line_no, is_report,
           list_transform(
               CASE WHEN is_report
                    THEN regexp_extract_all(line || chr(9), '("(?:[^"]|"")*"|[^\t]*)\t', 1)
                    ELSE regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1) END,
               lambda cell: if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell)
           ) AS cells,
           row_number() OVER (PARTITION BY file ORDER BY line_no) = 1 AS is_header
    FROM (SELECT *, ends_with(file, 'quality_report.tsv') AS is_report FROM file_lines)
    WHERE (is_report OR ends_with(file, 'taxonomy_calls.csv'))
      AND regexp_matches(line, '[^\x00-\x20]')
),

-- The columns that each kind of file must have.
declared AS (
    SELECT true AS is_report,
           ['Name', 'Completeness', 'Contamination', 'Completeness_Model_Used',
            'Translation_Table_Used', 'Coding_Density', 'Contig_N50', 'Average_Gene_Length',
            'Genome_Size', 'GC_Content', 'Total_Coding_Sequences', 'Total_Contigs',
            'Max_Contig_Length', 'Additional_Notes'] AS wanted,
           ['text', 'float', 'float', 'text', 'int', 'float', 'int', 'float', 'int', 'float',
            'int', 'int', 'int', 'text'] AS types
    UNION ALL
    SELECT false,
           ['Name', 'Phylum', 'Species', 'Percent_Identity', 'Remark'],
           ['text', 'text', 'text', 'float', 'text']
),

headers AS (
    SELECT file, is_report, cells AS header, wanted, types,
           [name FOR name IN wanted IF len([cell FOR cell IN cells IF cell = name]) <> 1] AS lacking
    FROM split_lines JOIN declared USING (is_report)
    WHERE is_header
),

-- The data rows, with their cells in the declared order as `texts`.
text_rows AS (
    SELECT file, line_no, is_report, wanted, types, len(cells) AS cell_count,
           [CASE WHEN NOT list_contains(lacking, name)
                 THEN nullif(cells[list_position(header, name)], '') END
            FOR name IN wanted] AS texts
    FROM split_lines JOIN headers USING (file, is_report)
    WHERE NOT is_header
),

-- The same rows with `numbers`: each cell as a number, or null if it is none.
data_rows AS (
    SELECT *,
           [CASE
                WHEN types[i] = 'int' AND regexp_full_match(bare[i], '[+-]?([0-9]+\.?|\.)[0-9]*')
                THEN TRY_CAST(regexp_replace(bare[i], '^([+-]?)([0-9]*).*', '\10\2')
                    AS INTEGER)::DOUBLE
                WHEN types[i] = 'float' AND regexp_full_match(bare[i], '(?i)nan|[+-]?inf(inity)?')
                THEN TRY_CAST(bare[i] AS DOUBLE)
                WHEN types[i] = 'float'
                 AND regexp_full_match(bare[i],
                     '(?i)[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?[fd]?')
                THEN TRY_CAST(rtrim(bare[i], 'fFdD') AS FLOAT)::DOUBLE
            END FOR i IN generate_series(1, len(types))] AS numbers
    FROM (
        SELECT *, [regexp_replace(t, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') FOR t IN texts] AS bare
        FROM text_rows
    )
),

measure_cells AS (
    SELECT file, line_no, lower(wanted) AS column_name, text,
           text IS NOT NULL AND number IS NULL AS lost
    FROM (
        SELECT file, line_no, unnest(wanted) AS wanted, unnest(types) AS type,
               unnest(texts) AS text, unnest(numbers) AS number
        FROM data_rows
        WHERE is_report
    )
    WHERE type <> 'text'
),

report_rows AS (
    SELECT file, line_no, texts[1] AS name,
           {completeness: numbers[2]::FLOAT, contamination: numbers[3]::FLOAT,
            completeness_model_used: texts[4], translation_table_used: numbers[5]::INTEGER,
            coding_density: numbers[6]::FLOAT, contig_n50: numbers[7]::INTEGER,
            average_gene_length: numbers[8]::FLOAT, genome_size: numbers[9]::INTEGER,
            gc_content: numbers[10]::FLOAT, total_coding_sequences: numbers[11]::INTEGER,
            total_contigs: numbers[12]::INTEGER, max_contig_length: numbers[13]::INTEGER,
            additional_notes: texts[14]} AS result
    FROM data_rows
    WHERE is_report
),

-- The events with the parts of their completion time, and its instant.
timed_events AS (
    SELECT * EXCLUDE (p),
           CASE WHEN p.date NOT LIKE '0000%' THEN TRY_CAST(p.date AS DATE) END AS local_day,
           p.zone AS zone,
           CASE WHEN p.sign = '-' THEN -1 ELSE 1 END
               * (('0' || p.zone_hours)::INTEGER * 60 + ('0' || p.zone_minutes)::INTEGER)
                   AS zone_offset,
           CASE WHEN zone <> '' AND abs(zone_offset) <= 18 * 60 THEN timezone(
               'UTC',
               local_day::TIMESTAMP
                   + to_hours(('0' || p.hours)::INTEGER)
                   + to_minutes(('0' || p.minutes)::INTEGER - zone_offset)
                   + to_microseconds(('0' || p.seconds || rpad(p.fraction, 6, '0'))::BIGINT)
           ) END AS completed_at
    FROM (
        SELECT *, regexp_extract(
            completion_time,
            '^(\d{4}-\d\d-\d\d)(?:[T ]([01]\d|2[0-3]):([0-5]\d)(?::([0-5]\d)(?:\.(\d+))?)?'
                || '(Z|([+-])(\d\d)(?::?([0-5]\d))?)?)?$',
            ['date', 'hours', 'minutes', 'seconds', 'fraction',
             'zone', 'sign', 'zone_hours', 'zone_minutes']
        ) AS p
        FROM job_events
    )
),

specs AS (
    SELECT *, [entry FOR entry IN importer_meta IF entry.key = 'deltatable'][1].value AS setting,
           (SELECT count(*) FROM importer_specs other WHERE other.image = spec.image) AS sharing
    FROM importer_specs spec
),

-- The deliveries with their place in arrival order, their spec and their table.
routed AS (
    SELECT event.*, spec_file, py_module, setting,
           row_number() OVER (ORDER BY delivered_at, delivery_id) AS arrival,
           CASE WHEN spec_file IS NOT NULL THEN 'routed'
                WHEN event.image IN (SELECT image FROM specs) THEN 'ambiguous'
                ELSE 'unrouted' END AS route,
           CASE py_module WHEN 'importers.genome_quality' THEN 'quality_report.tsv'
                          WHEN 'importers.taxonomy' THEN 'taxonomy_calls.csv' END AS suffix,
           CASE WHEN namespace_prefix <> '' AND setting <> ''
                 AND regexp_full_match(namespace_prefix || setting, '[a-z0-9_]+\.[a-z0-9_]+')
                THEN namespace_prefix || setting END AS target_table
    FROM timed_events event LEFT JOIN specs ON specs.image = event.image AND sharing = 1
),

manifest_entries AS (
    SELECT * EXCLUDE (entry), entry.file AS file, entry.crc64nvme AS claimed
    FROM (SELECT * EXCLUDE (outputs), unnest(outputs) AS entry FROM job_events)
    WHERE entry.file IS NOT NULL
),

listed_reports AS (
    SELECT DISTINCT * EXCLUDE (claimed)
    FROM manifest_entries
    WHERE ends_with(file, 'quality_report.tsv')
),

delivery_files AS (
    SELECT DISTINCT delivery_id, file
    FROM routed JOIN manifest_entries USING (delivery_id)
    WHERE ends_with(file, suffix)
),

-- The deliveries with their status: the first fault that applies, or sound.
screened AS (
    SELECT routed.*, coalesce(files, 0) AS file_count, coalesce(rows, 0) AS row_count,
           CASE WHEN route <> 'routed' THEN route
                WHEN suffix IS NULL THEN 'unknown_module'
                WHEN files IS NULL THEN 'no_files'
                WHEN coalesce(setting, '') = '' THEN 'no_table'
                WHEN target_table IS NULL THEN 'bad_target'
                WHEN found < files THEN 'missing_file'
                WHEN layouts > 1 THEN 'mixed_headers'
                WHEN layouts = 0 OR most_lacking > 0 THEN 'missing_columns'
                WHEN names < rows THEN 'bad_names'
                ELSE 'sound' END AS status
    FROM routed
    LEFT JOIN (
        SELECT delivery_id, count(*) AS files, count(size_bytes) AS found,
               count(DISTINCT header) AS layouts, max(len(lacking)) AS most_lacking
        FROM delivery_files LEFT JOIN stored_files USING (file) LEFT JOIN headers USING (file)
        GROUP BY ALL
    ) USING (delivery_id)
    LEFT JOIN (
        SELECT delivery_id, count(*) AS rows, count(DISTINCT texts[1]) AS names
        FROM delivery_files JOIN text_rows USING (file)
        GROUP BY ALL
    ) USING (delivery_id)
),

sound_quality AS (
    SELECT * FROM screened WHERE status = 'sound' AND py_module = 'importers.genome_quality'
),

last_sound_quality AS (
    SELECT * FROM sound_quality QUALIFY arrival = max(arrival) OVER (PARTITION BY job_id)
),

-- Every typed report row, once for each delivery that lists its file.
delivered_rows AS (
    SELECT * EXCLUDE (outputs)
    FROM screened JOIN delivery_files USING (delivery_id) JOIN report_rows USING (file)
),

sound_rows AS (SELECT * FROM delivered_rows WHERE status = 'sound'),

-- The row that each name is left with by the sound deliveries.
last_rows AS (
    SELECT * FROM sound_rows QUALIFY arrival = max(arrival) OVER (PARTITION BY target_table, name)
),

sound_calls AS (
    SELECT target_table, namespace_prefix, arrival, texts[1] AS name, job_id, texts[2] AS phylum,
           texts[3] AS species, numbers[4]::FLOAT AS percent_identity, texts[5] AS remark
    FROM screened JOIN delivery_files USING (delivery_id) JOIN data_rows USING (file)
    WHERE status = 'sound' AND py_module = 'importers.taxonomy'
),

-- The stored rows, the waiting rows and the replica, each row with an id.
typed_tables AS (
    SELECT side, target_table, name, job_id, row_number() OVER () AS row_id,
           struct_pack(*COLUMNS(* EXCLUDE (side, target_table, name, job_id))) AS result
    FROM (
        SELECT 'stored' AS side, * FROM genome_quality
        UNION ALL SELECT 'updates', * FROM quality_updates
        UNION ALL SELECT 'replica', * FROM quality_replica
    )
),

held AS MATERIALIZED (SELECT * FROM typed_tables WHERE side = 'stored'),

incoming AS MATERIALIZED (SELECT * FROM typed_tables WHERE side = 'updates'),

-- The tenants' tables after all sound deliveries.
imported AS (
    SELECT target_table, name, coalesce(won.job_id, held.job_id) AS job_id,
           coalesce(won.result, held.result) AS result, delivery_id, delivered_at
    FROM held FULL JOIN last_rows won USING (target_table, name)
),

-- The rows of each side, numbered within their name so that they can be paired.
numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY side, target_table, name
        ORDER BY job_id NULLS FIRST, result.completeness NULLS FIRST,
            result.contamination NULLS FIRST,
            result.completeness_model_used NULLS FIRST, result.translation_table_used NULLS FIRST,
            result.coding_density NULLS FIRST, result.contig_n50 NULLS FIRST,
            result.average_gene_length NULLS FIRST, result.genome_size NULLS FIRST,
            result.gc_content NULLS FIRST, result.total_coding_sequences NULLS FIRST,
            result.total_contigs NULLS FIRST, result.max_contig_length NULLS FIRST,
            result.additional_notes NULLS FIRST
    ) AS occurrence
    FROM typed_tables
),

numbered_cells AS (
    SELECT side, target_table, name, occurrence, column_name, number, NULL::VARCHAR AS text
    FROM (
        SELECT side, target_table, name, occurrence,
               COLUMNS('^(completeness$|conta|trans|cod|contig|av|gen|gc|tot|max)')::DOUBLE
        FROM (SELECT *, unnest(result) FROM numbered)
    ) UNPIVOT INCLUDE NULLS (
        number FOR column_name IN (COLUMNS(* EXCLUDE (side, target_table, name, occurrence)))
    )
    UNION ALL
    SELECT side, target_table, name, occurrence, column_name, NULL, text
    FROM (SELECT *, unnest(result) FROM numbered)
    UNPIVOT INCLUDE NULLS (
        text FOR column_name IN (job_id, completeness_model_used, additional_notes)
    )
),

-- The unpaired rows and differing cells of the stored rows and their replica.
differences AS (
    SELECT target_table, name, occurrence, '*' AS column_name, 'only_' || min(side) AS kind,
           NULL::DOUBLE AS stored_number, NULL::DOUBLE AS replica_number,
           NULL::VARCHAR AS stored_text, NULL::VARCHAR AS replica_text
    FROM numbered
    WHERE side <> 'updates'
    GROUP BY target_table, name, occurrence
    HAVING count(*) = 1
    UNION ALL
    SELECT a.target_table, a.name, a.occurrence, a.column_name, 'cell',
           a.number, b.number, a.text, b.text
    FROM numbered_cells a JOIN numbered_cells b
      ON a.target_table = b.target_table AND a.name IS NOT DISTINCT FROM b.name
     AND a.occurrence = b.occurrence AND a.column_name = b.column_name
    WHERE a.side = 'stored' AND b.side = 'replica' AND CASE
        WHEN isfinite(a.number) AND isfinite(b.number) AND a.column_name IN
            ('completeness', 'contamination', 'coding_density', 'average_gene_length', 'gc_content')
        THEN abs(a.number - b.number)
            > greatest(1e-12, 1e-6 * greatest(abs(a.number), abs(b.number)))
        ELSE a.number IS DISTINCT FROM b.number OR a.text IS DISTINCT FROM b.text
            OR isnan(a.number) END
)
