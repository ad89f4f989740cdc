"""Train models on the tables, save them, and load them to label new rows."""

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, col, count_if, sqrt

from strandline.operators.centroids import (
    CENTROIDS,
    KMeansConfig,
    k_means,
    compute_centroids,
    with_nearest_centroid,
)
from strandline.operators.clusters import build_domain_sets, domain_vector
from strandline.reporting import log
from strandline.sources import filesystem
from strandline.sources.stored import load_table, store_table
from strandline.workspace import (
    materialize,
    materialize_with_metrics,
    release,
    stores_result,
)

ACCURACY_FILE = "_accuracy.json"


class TrainingResult(NamedTuple):
    """A classifier's ``predictions``, with the correct and total counts of held-out labels."""

    predictions: DataFrame
    n_right: int
    n_tested: int


def predict(
    examples: DataFrame, keys: Sequence[str], model: str, *passthrough_cols: str
) -> DataFrame:
    """Apply a saved model, returning ``keys``, ``passthrough_cols`` and the ``predicted`` label."""
    centroids = load_table(examples.sparkSession, CENTROIDS, model)
    predicted = col("nearest.label").alias("predicted")
    return with_nearest_centroid(examples, keys, centroids).select(
        *keys, *passthrough_cols, predicted
    )


def train_classifier(
    examples: DataFrame, keys: Sequence[str], holdout_condition: Column, model: str
) -> TrainingResult:
    """Train a nearest-centroid classifier and save it along with its held-out accuracy.

    ``examples`` must have ``keys``, a ``vector`` and a nullable ``label``. The predictions cover
    every example and add ``held_out`` and ``predicted``, which is null only if the model is empty.
    """
    filesystem.require_paths_absent(examples.sparkSession, model)
    examples = materialize(
        examples.withColumn("held_out", holdout_condition), "examples"
    )
    label = col("label")
    is_held_out = col("held_out")
    store_table(
        compute_centroids(examples.where(label.isNotNull() & ~is_held_out)),
        CENTROIDS,
        model,
    )
    predictions, n_correct, n_tested = materialize_with_metrics(
        predict(examples, keys, model, "label", "held_out"),
        "predictions",
        count_if(is_held_out & (label == col("predicted"))),
        count_if(is_held_out & label.isNotNull()),
    )
    log.info("held-out accuracy of %s: %d of %d", model, n_correct, n_tested)
    accuracy_json = json.dumps({"n_right": n_correct, "n_tested": n_tested})
    filesystem.write_small_file(
        examples.sparkSession, f"{model}/{ACCURACY_FILE}", accuracy_json
    )
    release(examples)
    return TrainingResult(predictions, n_correct, n_tested)


def _build_unit_vectors(features: DataFrame) -> DataFrame:
    vector = domain_vector(1 / sqrt(array_size("tokens")))
    return build_domain_sets(features).select("cluster_id", vector.alias("vector"))


def _to_family_assignments(assignments: DataFrame) -> DataFrame:
    family_no = col("label").cast("int").alias("family_no")
    return assignments.select("cluster_id", family_no, "sq_distance")


@stores_result
def learn_families(
    features: DataFrame,
    k: int,
    model: str,
    seed: int = 0,
    effort: KMeansConfig = KMeansConfig(),
) -> DataFrame:
    """Group gene clusters into at most ``k`` families by k-means on their domains.

    Saves the centroids to ``model``, and returns each ``cluster_id`` with its ``family_no`` and
    ``sq_distance`` to the centroid.
    """
    filesystem.require_paths_absent(features.sparkSession, model)
    assignments, centroids = k_means(
        _build_unit_vectors(features), "cluster_id", k, seed, effort
    )
    store_table(centroids, CENTROIDS, model)
    return _to_family_assignments(assignments)


def assign_families(features: DataFrame, model: str) -> DataFrame:
    """Assign each gene cluster to the nearest family centroid saved by ``learn_families``."""
    centroids = load_table(features.sparkSession, CENTROIDS, model)
    assignments = with_nearest_centroid(
        _build_unit_vectors(features), ["cluster_id"], centroids
    )
    return _to_family_assignments(assignments.select("cluster_id", "nearest.*"))
