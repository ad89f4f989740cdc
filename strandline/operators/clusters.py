"""Compare gene clusters by their products and protein domains.

Each file in a feature table is one cluster, and its path is the ``cluster_id``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    map_from_arrays,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
)

from strandline.functions.genbank import qualifier_values
from strandline.operators.components import with_component
from strandline.operators.copies import group_by_content, expand_to_member_pairs
from strandline.operators.features import filter_by_feature_type
from strandline.operators.layout import fan_out
from strandline.operators.similarity import (
    find_closest_pairs,
    find_similar_pairs,
    similarity_groups,
)
from strandline.operators.skew import (
    salted_join,
    top_n_per_group,
    with_group_aggregates,
)
from strandline.sources.genbank import region_path
from strandline.tables import REGION_KEY
from strandline.workspace import materialize, materialize_with_count, stores_result

_DOMAINS_PER_ROW = 64


def _qualifier_values_for_type(feature_type: str, qualifier: str) -> Column:
    return when(col("feature_type") == feature_type, qualifier_values(qualifier))


def build_domain_sets(features: DataFrame) -> DataFrame:
    """Collect the sorted, distinct domains as ``tokens`` for each ``cluster_id`` that has any.

    Set size is bounded by the catalogue of known domains, regardless of cluster size.
    """
    domain = explode(qualifier_values("domain_id")).alias("domain")
    return (
        filter_by_feature_type(features, "domain")
        .select(region_path().alias("cluster_id"), domain)
        .groupBy("cluster_id")
        .agg(sort_array(collect_set("domain")).alias("tokens"))
    )


def domain_vector(weight: Column) -> Column:
    """Encode the domain set in ``tokens`` as a sparse vector whose entries all equal ``weight``."""
    return map_from_arrays("tokens", array_repeat(weight, array_size("tokens")))


def build_product_examples(features: DataFrame) -> DataFrame:
    """Return ``genome_name``, a binary ``vector`` and ``label`` for each cluster with domains.

    The label is the cluster's product if it has exactly one, and null otherwise.
    """
    values = coalesce(
        _qualifier_values_for_type("domain", "domain_id"),
        _qualifier_values_for_type("region", "product"),
    )
    domain, product = (
        when(col("feature_type") == feature_type, col("value"))
        for feature_type in ("domain", "region")
    )
    return (
        features.withColumn("value", explode(values))
        .groupBy(region_path().alias("cluster_id"))
        .agg(
            F.min("genome_name").alias("genome_name"),
            when(F.min(product) == F.max(product), F.min(product)).alias("label"),
            collect_set(domain).alias("tokens"),
        )
        .where(array_size("tokens") > 0)
        .select(
            "cluster_id",
            "genome_name",
            "label",
            domain_vector(lit(1.0)).alias("vector"),
        )
    )


def summarize_products(features: DataFrame) -> DataFrame:
    """Compute cluster counts, hybrid counts and the fraction of genomes per dataset and product."""
    by_cluster = (
        filter_by_feature_type(features, "region")
        .select(*REGION_KEY, explode(qualifier_values("product")).alias("product"))
        .groupBy(*REGION_KEY)
        .agg(collect_set("product").alias("products"))
    )
    genome_counts = features.groupBy("dataset_name").agg(
        count_distinct("genome_name").alias("n_all")
    )
    return (
        by_cluster.withColumn("product", explode("products"))
        .groupBy("dataset_name", "product")
        .agg(
            count("*").alias("n_clusters"),
            count_if(array_size("products") > 1).alias("n_hybrid"),
            count_distinct("genome_name").alias("n_genomes"),
        )
        .join(genome_counts, "dataset_name")
        .withColumn("genome_share", col("n_genomes") / col("n_all"))
        .drop("n_all")
    )


def compute_domain_cooccurrence(
    features: DataFrame, min_clusters: int = 3
) -> DataFrame:
    """Return the domain pairs that co-occur in at least ``min_clusters`` clusters, with their lift.

    To limit the number of generated pairs, domains that occur in fewer clusters are pruned first
    and identical sets are deduplicated.
    """
    domain_sets, n_clusters = materialize_with_count(
        build_domain_sets(features), "domain-sets"
    )
    cluster_domains = domain_sets.select("cluster_id", explode("tokens").alias("id"))
    distinct_sets = (
        with_group_aggregates(cluster_domains, ["id"], count("*").alias("n"))
        .where(col("n") >= min_clusters)
        .groupBy("cluster_id")
        .agg(sort_array(collect_list(struct("id", "n"))).alias("domains"))
        .groupBy("domains")
        .agg(count("*").alias("n_copies"))
    )
    n_both = col("n_both")
    n_a = col("a.n")
    n_b = col("b.n")
    return (
        _explode_domain_pairs(distinct_sets)
        .groupBy("a", "b")
        .agg(F.sum("n_copies").alias("n_both"))
        .where(n_both >= min_clusters)
        .select(
            col("a.id").alias("domain_a"),
            col("b.id").alias("domain_b"),
            "n_both",
            n_a.alias("n_a"),
            n_b.alias("n_b"),
            (n_both * float(n_clusters) / (n_a.cast("double") * n_b)).alias("lift"),
        )
    )


def _explode_domain_pairs(domain_sets: DataFrame) -> DataFrame:
    """Pair each domain ``a`` in a set with each later ``b``, splitting large sets across tasks."""
    size = array_size("domains")
    chunk_start = col("first")
    chunk_starts = sequence(lit(1), size, lit(_DOMAINS_PER_ROW))
    later_domains = F.slice("domains", chunk_start + col("at") + 1, size)
    return (
        fan_out(
            domain_sets.withColumn("first", explode(chunk_starts)), "domains", "first"
        )
        .select(
            "*",
            posexplode(F.slice("domains", chunk_start, _DOMAINS_PER_ROW)).alias(
                "at", "a"
            ),
        )
        .select("n_copies", "a", explode(later_domains).alias("b"))
    )


def _jaccard_similarity() -> Column:
    return col("n_shared") / col("n_union")


@stores_result
def similarity_network(features: DataFrame, min_similarity: float = 0.7) -> DataFrame:
    """Return all cluster pairs with a domain-set Jaccard similarity of at least ``min_similarity``."""
    domain_sets = group_by_content(build_domain_sets(features), "tokens")
    size = array_size("tokens").cast("bigint")
    self_pairs = domain_sets.distinct.where("n_copies > 1").select(
        "content_id", "content_id", size, size
    )
    content_pairs = find_similar_pairs(
        domain_sets.distinct, min_similarity, by_pairs=True
    ).union(self_pairs)
    pairs = expand_to_member_pairs(content_pairs, domain_sets, "cluster_id").withColumn(
        "similarity", _jaccard_similarity()
    )
    return pairs.withColumnsRenamed({"member_a": "cluster_a", "member_b": "cluster_b"})


@stores_result
def network_families(features: DataFrame, min_similarity: float = 0.7) -> DataFrame:
    """Group clusters into families, the connected components of the similarity network.

    Each family is identified by its minimum ``cluster_id``. A cluster with no domains or no edges
    forms a singleton family.
    """
    domain_sets = group_by_content(build_domain_sets(features), "tokens")
    labels = similarity_groups(domain_sets.distinct, min_similarity, by_pairs=True)
    labelled = materialize(
        with_component(domain_sets.members, "content_id", labels), "families"
    )
    family_aggs = F.min("cluster_id").alias("family_id"), count("*").alias(
        "family_size"
    )
    clusters = features.select(region_path().alias("cluster_id")).distinct()
    family_members = with_group_aggregates(labelled, ["component"], *family_aggs)
    return clusters.join(family_members, "cluster_id", "left").select(
        "cluster_id",
        coalesce("family_id", "cluster_id").alias("family_id"),
        coalesce("family_size", lit(1)).alias("family_size"),
    )


@stores_result
def nearest_known(
    new_features: DataFrame,
    known_features: DataFrame,
    n: int = 5,
    min_similarity: float = 0.5,
) -> DataFrame:
    """Find each new cluster's exact top ``n`` known clusters at or above ``min_similarity``.

    Known clusters with identical domain sets tie, so only the first ``n`` of them are candidates.
    """
    queries = group_by_content(
        build_domain_sets(new_features).toDF("query_id", "tokens"), "tokens"
    )
    targets = group_by_content(
        build_domain_sets(known_features).toDF("target_id", "tokens"), "tokens"
    )
    candidates = top_n_per_group(targets.members, ["content_id"], ["target_id"], n)
    matches = (
        find_closest_pairs(
            queries.distinct, targets.distinct, min_similarity, n, by_pairs=True
        )
        .join(candidates.select(col("content_id").alias("id_b"), "target_id"), "id_b")
        .select(
            col("id_a").alias("content_id"),
            "target_id",
            _jaccard_similarity().alias("similarity"),
        )
    )
    top_matches = top_n_per_group(
        matches, ["content_id"], [desc("similarity"), "target_id"], n
    )
    return salted_join(queries.members, top_matches, ["content_id"]).select(
        "query_id", "target_id", "similarity", col("rank").alias("match_rank")
    )
