WITH held AS (
    SELECT DISTINCT concat_ws('/', dataset_name, genome_name, file_name) AS cluster_id, domain
    FROM region_features, unnest(feature_qualifiers['domain_id']) AS ids(domain)
    WHERE feature_type = 'domain' AND domain IS NOT NULL
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY cluster_id) AS size FROM held
)
SELECT
    a.cluster_id AS cluster_a,
    b.cluster_id AS cluster_b,
    count(*) AS n_shared,
    a.size + b.size - n_shared AS n_union,
    n_shared / n_union AS similarity
FROM sized AS a
JOIN sized AS b ON a.domain = b.domain AND a.cluster_id < b.cluster_id
GROUP BY cluster_a, cluster_b, a.size, b.size
HAVING 10 * n_shared >= 7 * n_union
