"""Test model persistence and the materialization of intermediate tables."""

import json
import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit

from strandline.jobs import learn
from strandline.operators import centroids, proteins
from strandline.sources.dataset import read_table
from strandline.workspace import materialize, release, get_shared_dir
from tests.support import assert_same_rows, collect_rows

EXAMPLES_SCHEMA = "id int, label string, vector map<string,double>"


def test_saved_classifier_predicts_new_rows_and_ignores_held_out_labels(
    spark, tmp_path
):
    rows = [
        (1, "a", {"x": 1.0, "y": 1.0}),
        (2, "b", {"z": 1.0}),
        (8, "a", {"x": 1.0}),
        (9, "never_learned", {"z": 1.0}),
    ]
    model_path = f"{tmp_path}/model"
    examples_df = spark.createDataFrame(rows, EXAMPLES_SCHEMA)
    result = learn.train_classifier(examples_df, ["id"], col("id") > 5, model_path)
    unlabeled_df = spark.createDataFrame(
        [(1, None, {"y": 1.0}), (2, None, {"new": 1.0})], EXAMPLES_SCHEMA
    )
    assert_same_rows(
        learn.predict(unlabeled_df, ["id"], model_path), [(1, "a"), (2, "b")]
    )
    saved_metrics = json.loads(Path(model_path, learn.ACCURACY_FILE).read_text())
    assert (result.n_right, result.n_tested) == tuple(saved_metrics.values()) == (1, 2)


def test_nearest_centroid_matches_brute_force(spark):
    rng = random.Random(4)
    vectors = [
        {f: rng.random() for f in rng.sample("uvwxyz", i % 4)} for i in range(40)
    ]
    rows = [
        (i, "abc"[i % 3] if vector else "empty", vector)
        for i, vector in enumerate(vectors)
    ]
    examples_df = spark.createDataFrame(rows, EXAMPLES_SCHEMA)
    centroids_df = materialize(centroids.compute_centroids(examples_df), "centres")

    weights = {
        (label, feature): weight for label, feature, weight in centroids_df.collect()
    }

    def squared_distance(vector, label):
        return sum(
            (vector.get(f, 0) - weights.get((label, f), 0.0)) ** 2 for f in "uvwxyz"
        )

    def expected_row(row_id, true_label, vector):
        min_distance, label = min(
            (squared_distance(vector, label), label) for label, _ in weights
        )
        return row_id, label, min_distance, squared_distance(vector, true_label)

    nearest_df = centroids.with_nearest_centroid(
        examples_df, ["id"], centroids_df, col("label")
    )
    assert_same_rows(
        collect_rows(nearest_df, "id", "nearest.*"),
        [expected_row(*row) for row in rows],
    )


def test_kmeans_raises_if_not_converged(spark, awkward_dataset, tmp_path):
    features_df = read_table(spark, awkward_dataset, "region_features")
    single_step_config = centroids.KMeansConfig(
        n_starts=1, first_steps=1, first_dimensions=2, max_steps=1
    )
    with pytest.raises(RuntimeError, match="not settled"):
        learn.learn_families(
            features_df, 5, f"{tmp_path}/model", effort=single_step_config
        )


def test_predictions_are_null_without_training_labels(spark, tmp_path):
    examples_df = spark.createDataFrame([(1, None, {"x": 1.0})], EXAMPLES_SCHEMA)
    result = learn.train_classifier(
        examples_df, ["id"], lit(False), f"{tmp_path}/model"
    )
    assert collect_rows(result.predictions, "id", "predicted") == [(1, None)]


def test_saved_centroids_reproduce_family_assignments(spark, awkward_dataset, tmp_path):
    features_df = read_table(spark, awkward_dataset, "region_features")
    fitted_df = learn.learn_families(features_df, 5, f"{tmp_path}/model")
    assigned_df = learn.assign_families(features_df, f"{tmp_path}/model")
    assert (
        fitted_df.join(assigned_df, ["cluster_id", "family_no"]).count()
        >= 0.98 * fitted_df.count()
    )


def test_kmeans_does_not_collapse_unrelated_sets_into_one_family(spark):
    rng = random.Random(6)
    feature_sets = [
        [*rng.sample(range(4000), 9), -1 if i % 3 else -2] for i in range(3000)
    ]
    rows = [
        (i, None, dict.fromkeys(map(str, features), 0.1**0.5))
        for i, features in enumerate(feature_sets)
    ]
    assigned_df, _ = centroids.k_means(
        spark.createDataFrame(rows, EXAMPLES_SCHEMA).drop("label"), "id", 12
    )
    sizes = [size for _, size in collect_rows(assigned_df.groupBy("label").count())]
    assert sum(size >= 20 for size in sizes) >= 8


def test_materialize_writes_to_checkpoint_dir(spark):
    file_path, *_ = materialize(spark.range(3), "numbers").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file_path


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_operator_cleans_up_intermediate_tables(spark, sample_dataset):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_paths = set(checkpoint_dir.iterdir())
    families_df = proteins.families(read_table(spark, sample_dataset, "proteins"))
    assert (
        len(set(checkpoint_dir.iterdir()) - initial_paths) == 1
        and not families_df.isEmpty()
    )
    release(families_df)
    assert set(checkpoint_dir.iterdir()) == initial_paths


def test_release_does_not_delete_external_table(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/mine")
    release(external_df := spark.read.parquet(f"{tmp_path}/mine"))
    assert external_df.count() == 3
