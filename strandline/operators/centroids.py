"""Nearest-centroid classification and k-means clustering of sparse vectors.

A ``vector`` is a map from feature to value. Centroids are stored as a table of ``label``,
``feature`` and ``weight``, so neither the labels nor the features have to fit on one machine.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    map_keys,
    map_values,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from strandline.operators.skew import salted_join
from strandline.tables import TableType, build_schema
from strandline.workspace import (
    run_concurrently,
    materialize,
    materialize_with_metrics,
    release,
)

CENTROIDS = TableType(
    "centres",
    build_schema(label=StringType(), feature=StringType(), weight=DoubleType()),
    unit=("label",),
)

_NEAREST_SCHEMA = StructType(
    [
        StructField("label", StringType()),
        StructField("sq_distance", DoubleType()),
        StructField("own_sq_distance", DoubleType()),
    ]
)


def compute_centroids(examples: DataFrame) -> DataFrame:
    """Compute the mean vector for each ``label``.

    A label whose vectors are all empty keeps one row, with a null feature.
    """
    sums = (
        examples.select("label", explode("vector").alias("feature", "value"))
        .groupBy("label", "feature")
        .agg(F.sum("value").alias("total"))
    )
    weight = zeroifnull("total") / col("count")
    sums_with_counts = examples.groupBy("label").count().join(sums, "label", "left")
    return sums_with_counts.select("label", "feature", weight.alias("weight"))


def with_nearest_centroid(
    vectors: DataFrame,
    keys: Sequence[str],
    centroids: DataFrame,
    own_label: Column | None = None,
) -> DataFrame:
    """Add a ``nearest`` struct with the ``label`` and ``sq_distance`` of the nearest centroid.

    Ties go to the smallest label, and both fields are null if there are no centroids.
    ``nearest.own_sq_distance`` is the squared distance to the centroid given by ``own_label``.
    ``keys`` must uniquely identify the rows.
    """
    own_label = lit(None).cast("string") if own_label is None else own_label
    with_own_label = vectors.select(*keys, "vector", own_label.alias("own_label"))
    return vectors.join(
        _find_nearest_centroid(with_own_label, keys, centroids), list(keys), "left"
    )


def _find_nearest_centroid(
    vectors: DataFrame, keys: Sequence[str], centroids: DataFrame
) -> DataFrame:
    """Compare each vector with the centroids it shares a feature with and the minimum-norm one.

    No other centroid can be closer than these candidates.
    """
    centroid_sq_norms = centroids.groupBy("label").agg(
        F.sum(col("weight") ** 2).alias("sq_length")
    )
    min_norm_label = centroid_sq_norms.agg(
        F.min(struct("sq_length", "label")).label
    ).first()[0]
    sq_norm = aggregate(map_values("vector"), lit(0.0), lambda acc, x: acc + x * x)
    # Emit the norm from a generator so that it is evaluated once per vector, not once per feature.
    with_norm = vectors.withColumn("own_sq_length", explode(array(sq_norm)))
    group_cols = [*keys, "own_label", "own_sq_length"]
    entries = with_norm.select(*group_cols, explode("vector").alias("feature", "value"))
    products = (
        salted_join(entries, centroids, ["feature"])
        .select(*group_cols, "label", (col("value") * col("weight")).alias("product"))
        .union(with_norm.select(*group_cols, lit(min_norm_label), lit(0.0)))
    )
    label = col("label")
    sq_distance = greatest(expr("own_sq_length - 2 * dot + sq_length"), lit(0.0))
    nearest = struct(
        F.min(struct(sq_distance, label)).label,
        F.min(sq_distance),
        F.min(when(label == col("own_label"), sq_distance)),
    )
    dot_products = products.groupBy(*group_cols, "label").agg(
        F.sum("product").alias("dot")
    )
    by_vector = salted_join(dot_products, centroid_sq_norms, ["label"]).groupBy(*keys)
    return by_vector.agg(nearest.cast(_NEAREST_SCHEMA).alias("nearest"))


@dataclass(frozen=True)
class KMeansConfig:
    """Initialization and convergence settings for k-means.

    Initialization takes the best of ``n_starts`` runs of ``first_steps`` iterations, on features
    hashed into ``first_dimensions`` dimensions. Exact iterations over all features follow until
    the fraction of vectors that would be reassigned is at most ``settled_share``. Failing to
    converge within ``max_steps`` iterations raises an error.
    """

    n_starts: int = 3
    first_steps: int = 10
    first_dimensions: int = 1 << 13
    settled_share: float = 0.02
    max_steps: int = 100


def k_means(
    vectors: DataFrame,
    key: str,
    k: int,
    seed: int = 0,
    config: KMeansConfig = KMeansConfig(),
) -> tuple[DataFrame, DataFrame]:
    """Cluster sets, encoded as unit vectors with equal entries, into at most ``k`` clusters.

    Returns the assignments (``key``, ``label`` and ``sq_distance`` to the assigned centroid) and
    the centroids.
    """
    vectors, n_vectors = materialize_with_metrics(vectors, "vectors", count("*"))
    if min(k, n_vectors) > 1:
        assignments = materialize(_init_clusters(vectors, k, seed, config), "groups")
    else:
        assignments = vectors.withColumn("label", lit("0"))
    own_sq_distance = col("nearest.own_sq_distance")
    to_release = [assignments, vectors]
    for _ in range(config.max_steps):
        centroids = materialize(compute_centroids(assignments), "centres")
        distances, n_reassigned = materialize_with_metrics(
            with_nearest_centroid(assignments, [key], centroids, col("label")),
            "distances",
            count_if(col("nearest.sq_distance") < own_sq_distance),
        )
        release(*to_release)
        if n_reassigned <= config.settled_share * n_vectors:
            return (
                distances.select(key, "label", own_sq_distance.alias("sq_distance")),
                centroids,
            )
        assignments = distances.select(key, "vector", "nearest.label")
        to_release = [distances, centroids]
    raise RuntimeError(f"k-means has not settled within {config.max_steps} steps")


def _init_clusters(
    vectors: DataFrame, k: int, seed: int, config: KMeansConfig
) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="hashed", numFeatures=config.first_dimensions
    )
    hashed = hashing_tf.transform(vectors.withColumn("tokens", map_keys("vector")))
    normalized = Normalizer(inputCol="hashed", outputCol="features").transform(hashed)
    # On sparse sets, the default initialization tends to yield one low-norm centroid that attracts
    # nearly all vectors. The block solver fails if there are fewer distinct vectors than clusters.
    options = {
        "initMode": "random",
        "solver": "row",
        "maxIter": config.first_steps,
        "tol": 0.01,
    }
    estimators = [KMeans(k=k, seed=seed + i, **options) for i in range(config.n_starts)]
    models = run_concurrently(
        vectors.sparkSession,
        [partial(estimator.fit, normalized) for estimator in estimators],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    label = col("prediction").cast("string").alias("label")
    return best_model.transform(normalized).select(*vectors.columns, label)
