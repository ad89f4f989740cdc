WITH swept AS (
    SELECT *, max(feature_end) OVER (
        PARTITION BY dataset_name, genome_name, file_name, feature_type
        ORDER BY feature_start, feature_end ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS reached
    FROM (SELECT DISTINCT * EXCLUDE (feature_qualifiers) FROM region_features)
)
SELECT
    dataset_name,
    genome_name,
    feature_type,
    count(*) AS n_features,
    count(DISTINCT file_name) AS n_files,
    greatest(max(feature_end - feature_start), 0) AS longest,
    sum(greatest(feature_end - greatest(feature_start, reached), 0))::BIGINT AS covered_bases
FROM swept
GROUP BY ALL
