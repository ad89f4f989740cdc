"""Test the quality profile's shuffle volume and edge cases. All reads are synthetic."""

import random
from types import SimpleNamespace

import pytest

from strandline.functions import buffers
from strandline.operators.read_profiles import build_position_profile
from strandline.tables import READS
from tests.awkward_data import dna
from tests.brute_force.sequences import read_quality_by_position
from tests.support import (
    assert_same_rows,
    collect_rows,
    settings,
    run_with_stage_metrics,
)

SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}


def expected_profile(reads_df):
    return read_quality_by_position(SimpleNamespace(seq_reads=reads_df.collect()))


def make_reads_df(spark, rows):
    full_rows = [
        ("r", "", seq, len(seq or ""), scores, record_id, path)
        for path, record_id, seq, scores in rows
    ]
    return spark.createDataFrame(full_rows, READS.schema)


@pytest.fixture(scope="module")
def one_run(spark):
    """Return 400 reads of 50 bases in two partitions, with scores over the signed byte range."""
    rng = random.Random(12)
    rows = [
        ("run/f", i, dna(rng, 50), rng.choices(range(-128, 128), k=50))
        for i in range(400)
    ]
    return make_reads_df(spark, rows).coalesce(2)


def test_each_task_shuffles_one_row_per_run_and_position(spark, one_run):
    with settings(spark, SMALL_ARROW_BATCH_CONF):
        actual, stages = run_with_stage_metrics(
            spark, lambda: build_position_profile(one_run)
        )
    assert_same_rows(actual, expected_profile(one_run))
    n_keys, n_positions = 400, 2 * 50
    assert (
        0 < sum(stage.shuffleWriteRecords() for stage in stages) <= n_keys + n_positions
    )


def test_profile_is_independent_of_batch_size(spark, one_run, monkeypatch):
    monkeypatch.setattr(buffers, "_BYTES_PER_BATCH", 1)
    with settings(spark, SMALL_ARROW_BATCH_CONF):
        assert_same_rows(build_position_profile(one_run), expected_profile(one_run))


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [("run/f", 0, "", []), ("run/f", 1, None, None)],
        [
            ("f", 0, "aNc", [None, None, -3]),
            ("f", 1, "Tg", [None, 0]),
            ("f", 2, "AX", [1, 2]),
        ],
        [("a/f", 0, "ACGT", [None] * 4), ("b/f", 0, "", [])],
    ],
    ids=["no reads", "no bases", "odd reads", "no scores"],
)
def test_profile_handles_duplicate_and_edge_case_rows(spark, rows):
    reads_df = make_reads_df(spark, rows * 2)
    assert_same_rows(build_position_profile(reads_df), expected_profile(reads_df))


def test_reads_with_null_path_form_separate_run(spark):
    reads_df = make_reads_df(
        spark, [(None, 0, "A", [5]), (None, None, "C", [7]), ("f", 0, "G", [9])]
    )
    actual = collect_rows(
        build_position_profile(reads_df.coalesce(1)), "run_dir", "n_reads", "mean_score"
    )
    assert_same_rows(actual, [(None, 2, 6.0), ("", 1, 9.0)])
