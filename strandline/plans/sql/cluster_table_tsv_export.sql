WITH regions AS (
    SELECT
        dataset_name, genome_name, file_name, feature_start, feature_end,
        list_sort(list_distinct(flatten(list(feature_qualifiers['product'])))) AS classes,
        flatten(list(feature_qualifiers['contig_edge'])) AS edges
    FROM region_features
    WHERE feature_type = 'region'
    GROUP BY ALL
), genes AS (
    SELECT DISTINCT dataset_name, genome_name, file_name, feature_start, feature_end
    FROM region_features
    WHERE feature_type = 'CDS'
)
SELECT
    dataset_name, genome_name, file_name, regions.feature_start, regions.feature_end,
    list_aggregate(classes, 'string_agg', ';') AS products,
    CASE WHEN list_contains(edges, 'True') THEN true WHEN list_contains(edges, 'False') THEN false END
        AS contig_edge,
    count(*) FILTER (
        genes.feature_start >= regions.feature_start AND genes.feature_end <= regions.feature_end
    ) AS n_cds
FROM regions
LEFT JOIN genes USING (dataset_name, genome_name, file_name)
GROUP BY ALL
