WITH genes AS (
    SELECT DISTINCT dataset_name, genome_name, file_name, feature_start, feature_end
    FROM region_features
    WHERE feature_type = 'CDS'
), hits AS (
    SELECT DISTINCT
        dataset_name, genome_name, file_name, feature_start AS hit_start, feature_end AS hit_end, id
    FROM region_features, unnest(feature_qualifiers['domain_id']) AS ids(id)
    WHERE feature_type = 'domain'
), paired AS (
    SELECT *, CASE WHEN hit_start >= feature_start AND hit_end <= feature_end THEN id END AS domain
    FROM genes
    LEFT JOIN hits USING (dataset_name, genome_name, file_name)
)
SELECT
    dataset_name, genome_name, file_name, feature_start, feature_end,
    count(domain) AS n_domains,
    coalesce(string_agg(domain, '>' ORDER BY hit_start, hit_end, domain), '') AS architecture
FROM paired
GROUP BY ALL
