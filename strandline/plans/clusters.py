"""Queries that compare gene clusters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from strandline.jobs.learn import learn_families, train_classifier
from strandline.jobs.regions import region_files
from strandline.operators import clusters
from strandline.operators.layout import fan_out
from strandline.operators.synteny import synteny_blocks
from strandline.sources.dataset import read_table
from strandline.sources.genbank import extract_features
from strandline.workspace import new_scratch_path


def _read_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "region_features")


def _read_region_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return fan_out(region_files(spark, read_table(spark, data_dir, "region_files")))


def dataset_product_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare datasets by the product classes of their gene clusters.

    Returns one row per dataset and product with its cluster count, hybrid cluster count and share
    of genomes.
    """
    return clusters.summarize_products(_read_features(spark, data_dir))


def domain_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find protein domains that tend to co-occur in gene clusters.

    Returns one row per domain pair found in at least three clusters, with its ``lift`` over the
    frequency expected by chance.
    """
    return clusters.compute_domain_cooccurrence(_read_features(spark, data_dir))


def cluster_similar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gene cluster similarity network, in which neighbors make related products.

    Returns one row per pair of clusters that share at least 70% of their domains. The search is
    exact, so no pair is missed.
    """
    return clusters.similarity_network(_read_features(spark, data_dir))


def cluster_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group gene clusters into families: the connected components of their similarity network.

    Returns one row per cluster with its family's first cluster and size.
    """
    return clusters.network_families(_read_features(spark, data_dir))


def approx_nearest_known_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each new cluster's nearest neighbors among stored clusters, to identify novel ones.

    Returns up to five ranked matches per new cluster, each sharing at least half of the domains.
    The search is exact.
    """
    files = _read_region_files(spark, data_dir)
    return clusters.nearest_known(
        extract_features(files), _read_features(spark, data_dir)
    )


def cluster_synteny_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find synteny blocks: runs of genes shared by two clusters, in the same or reverse order.

    Returns one row per maximal run of at least three genes with matching domains. ``n_oriented``
    counts the genes whose strand is also consistent with the block's ``direction``.
    """
    return synteny_blocks(_read_region_files(spark, data_dir))


def cluster_family_centroids(
    spark: SparkSession, data_dir: str, k: int = 12
) -> DataFrame:
    """Learn ``k`` broad gene cluster families as centroids in the domain feature space.

    Returns one row per cluster with its family and squared distance to the centroid. The centroids
    are saved for ``assign_families``.
    """
    return learn_families(
        _read_features(spark, data_dir), k, new_scratch_path(spark, "family-centres")
    )


def cluster_product_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a product classifier on the domains of labeled clusters and predict each cluster's class.

    Returns one row per cluster with domains. All clusters of genomes whose name ends in 0 or 5 form
    the holdout set, and the holdout accuracy is saved alongside the model.
    """
    examples = clusters.build_product_examples(_read_features(spark, data_dir))
    is_holdout = col("genome_name").rlike(r"[05]\z")
    model_path = new_scratch_path(spark, "product-model")
    return train_classifier(
        examples, ["cluster_id"], is_holdout, model_path
    ).predictions
