SELECT
    dataset_name, genome_name, file_name, feature_start, feature_end,
    list_any_value(feature_qualifiers['locus_tag']) AS locus_tag,
    list_any_value(feature_qualifiers['product']) AS product,
    list_any_value(feature_qualifiers['translation']) AS translation,
    list_aggregate(feature_qualifiers['note'], 'string_agg', '; ') AS notes
FROM region_features
WHERE feature_type = 'CDS'
