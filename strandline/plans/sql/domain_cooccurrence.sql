WITH held AS (
    SELECT DISTINCT concat_ws('/', dataset_name, genome_name, file_name) AS cluster_id, domain
    FROM region_features, unnest(feature_qualifiers['domain_id']) AS ids(domain)
    WHERE feature_type = 'domain' AND domain IS NOT NULL
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY domain) AS n FROM held
)
SELECT
    a.domain AS domain_a,
    b.domain AS domain_b,
    count(*) AS n_both,
    a.n AS n_a,
    b.n AS n_b,
    n_both * (SELECT count(DISTINCT cluster_id) FROM held) / (n_a * n_b) AS lift
FROM counted AS a
JOIN counted AS b ON a.cluster_id = b.cluster_id AND a.domain < b.domain
GROUP BY domain_a, domain_b, n_a, n_b
HAVING n_both >= 3
