WITH translations AS (
    SELECT DISTINCT
        concat_ws('/', dataset_name, genome_name, file_name) AS file_path,
        coalesce(
            list_any_value(feature_qualifiers['locus_tag']),
            concat_ws('_', 'cds', feature_start, feature_end)
        ) AS seq_id,
        list_any_value(feature_qualifiers['translation']) AS sequence
    FROM region_features
    WHERE feature_type = 'CDS'
)
SELECT
    file_path,
    row_number() OVER (PARTITION BY file_path ORDER BY seq_id, sequence) - 1 AS record_id,
    seq_id,
    sequence,
    length(sequence) AS length,
    regexp_full_match(sequence, '[A-Za-z*_]*') AS is_valid
FROM translations
WHERE sequence <> ''
