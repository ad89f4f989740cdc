WITH protoclusters AS (
    SELECT DISTINCT dataset_name, genome_name, file_name, feature_start, feature_end
    FROM region_features
    WHERE feature_type = 'protocluster'
), genes AS (
    SELECT DISTINCT dataset_name, genome_name, file_name, feature_start, feature_end
    FROM region_features
    WHERE feature_type = 'CDS'
)
SELECT
    dataset_name, genome_name, file_name,
    protoclusters.feature_start AS proto_start,
    protoclusters.feature_end AS proto_end,
    genes.feature_start AS cds_start,
    genes.feature_end AS cds_end,
    least(proto_end, cds_end) - greatest(proto_start, cds_start) AS overlap_bases,
    cds_start >= proto_start AND cds_end <= proto_end AS inside,
    row_number() OVER (
        PARTITION BY dataset_name, genome_name, file_name, proto_start, proto_end
        ORDER BY cds_start, cds_end
    ) AS gene_rank
FROM protoclusters
JOIN genes USING (dataset_name, genome_name, file_name)
WHERE overlap_bases > 0
