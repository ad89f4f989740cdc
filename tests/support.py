"""Helpers for building inputs and comparing results."""

import math
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession


class Dataset:
    """Expose each Parquet table in a dataset folder as an attribute holding a list of Python rows."""

    def __init__(self, folder: str):
        self._folder = folder

    def __getattr__(self, table: str) -> list[SimpleNamespace]:
        return _read_rows(f"{self._folder}/{table}.parquet")


@cache
def _read_rows(path: str) -> list[SimpleNamespace]:
    rows = pq.read_table(path).to_pylist(maps_as_pydicts="strict")
    return [SimpleNamespace(**row) for row in rows]


def collect_rows(table: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame as a list of tuples, optionally selecting only ``columns``."""
    return [
        tuple(row) for row in (table.select(*columns) if columns else table).collect()
    ]


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that rows match in any order, including duplicates, with a small tolerance for floats."""

    def non_float_key(row: tuple) -> str:
        return repr([float if isinstance(value, float) else value for value in row])

    def sort_rows(rows: DataFrame | Iterable) -> list[tuple]:
        rows = collect_rows(rows) if isinstance(rows, DataFrame) else map(tuple, rows)
        return sorted(rows, key=lambda row: (non_float_key(row), repr(row)))

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    actual_counts = Counter(map(non_float_key, actual))
    expected_counts = Counter(map(non_float_key, expected))
    if actual_counts != expected_counts:
        extra = list(actual_counts - expected_counts)
        missing = list(expected_counts - actual_counts)
        message = (
            f"{len(extra)} extra: {extra[:3]}\n{len(missing)} missing: {missing[:3]}"
        )
        raise AssertionError(message)
    for actual_row, expected_row in zip(actual, expected):
        float_pairs = [
            (a, b) for a, b in zip(actual_row, expected_row) if isinstance(a, float)
        ]
        assert all(
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) for a, b in float_pairs
        ), (actual_row, expected_row)


def run_with_stage_metrics(
    spark: SparkSession, job: Callable[[], DataFrame]
) -> tuple[list[tuple], list]:
    """Run ``job`` and return its collected rows along with the Spark metrics for each of its stages."""
    jvm_context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    job_group_id = uuid.uuid4().hex
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        rows = collect_rows(job())
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    jvm_context.listenerBus().waitUntilEmpty()
    job_infos = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stage_ids = filter(
        tracker.getStageInfo,
        {stage_id for job_info in job_infos for stage_id in job_info.stageIds},
    )
    return rows, list(map(jvm_context.statusStore().lastStageAttempt, stage_ids))


def write_files(folder: Path, files: Mapping[str, str | None]) -> Path:
    """Write files under ``folder`` without newline translation, skipping those whose text is None."""
    for name, text in files.items():
        if text is not None:
            (folder / name).parent.mkdir(parents=True, exist_ok=True)
            (folder / name).write_bytes(text.encode())
    return folder


def make_file_table(spark: SparkSession, files: Mapping[str, str | None]) -> DataFrame:
    """Build a ``(file_path, body)`` DataFrame from a mapping of paths to file contents."""
    return spark.createDataFrame(list(files.items()), "file_path string, body string")


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]):
    """Override Spark session configs for the duration of a ``with`` block."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
