WITH products AS (
    SELECT dataset_name, genome_name, file_name, product,
        count(*) OVER (PARTITION BY dataset_name, genome_name, file_name) > 1 AS is_hybrid
    FROM region_features, unnest(feature_qualifiers['product']) AS classes(product)
    WHERE feature_type = 'region' AND product IS NOT NULL
    GROUP BY dataset_name, genome_name, file_name, product
), datasets AS (
    SELECT dataset_name, count(DISTINCT genome_name) AS n_all FROM region_features GROUP BY ALL
)
SELECT
    dataset_name,
    product,
    count(*) AS n_clusters,
    count(*) FILTER (is_hybrid) AS n_hybrid,
    count(DISTINCT genome_name) AS n_genomes,
    n_genomes / n_all AS genome_share
FROM products
JOIN datasets USING (dataset_name)
GROUP BY dataset_name, product, n_all
