"""Intermediate tables in the cluster's shared checkpoint folder.

Lineage is cut by writing Parquet there, so the loss of an executor never loses a result that
later steps depend on. A table is deleted again as soon as nothing is left to read it.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, monotonically_increasing_id

from strandline.reporting import get_observed_metrics
from strandline.session import temporary_defaults
from strandline.sources.filesystem import resolve_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Once a table is written, the shuffle files that led to it only take up the executors' disks.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

Result = TypeVar("Result")

# Only the tables that ``materialize`` wrote in this process are known here, and can be deleted.
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_active_scope: ContextVar[list[DataFrame] | None] = ContextVar(
    "temporary_tables", default=None
)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may leave it unset."""
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    own_folder = tempfile.mkdtemp(prefix="strandline-")
    atexit.register(shutil.rmtree, own_folder, ignore_errors=True)
    context.setCheckpointDir(own_folder)
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A path in the shared folder that does not exist yet."""
    return f"{get_shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Compute ``rows`` once and return them as a scan of the written table."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, label)
    with temporary_defaults(spark, _SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(path)
    return _register_temp_table(spark.read.schema(rows.schema).parquet(path), path)


def _register_temp_table(table: DataFrame, path: str) -> DataFrame:
    _materialized_paths[table] = path
    if (scope := _active_scope.get()) is not None:
        scope.append(table)
    return table


def release(*tables: DataFrame) -> None:
    """Delete tables that ``materialize`` returned. Any other DataFrame is left alone."""
    for table in tables:
        if path := _materialized_paths.pop(table, None):
            system, location = resolve_path(table.sparkSession, path)
            system.delete(location, True)


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Release all tables that this thread materializes in the block, at its end."""
    made: list[DataFrame] = []
    token = _active_scope.set(made)
    try:
        yield
    finally:
        _active_scope.reset(token)
        release(*made)


def stores_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make an operator leave one table behind, its result, however many it needs on the way."""

    @wraps(operator)
    def run(*arguments, **options) -> DataFrame:
        with temporary_tables():
            result = operator(*arguments, **options)
            if result not in _materialized_paths:
                result = materialize(result, operator.__name__.strip("_"))
            path = _materialized_paths.pop(result)
        return _register_temp_table(result, path)

    return run


def materialize_with_metrics(rows: DataFrame, label: str, *measures: Column) -> tuple:
    """The materialized ``rows``, then some aggregates over them from the same pass (0 if null)."""
    observation = Observation()
    named = {f"measure_{n}": measure for n, measure in enumerate(measures)}
    watched = rows.observe(
        observation, *(measure.alias(name) for name, measure in named.items())
    )
    stored = materialize(watched, label)
    values = get_observed_metrics(observation)
    return stored, *(values.get(name) or 0 for name in named)


def materialize_with_count(rows: DataFrame, label: str) -> tuple[DataFrame, int]:
    """The materialized ``rows`` and their number."""
    return materialize_with_metrics(rows, label, count("*"))


def assign_unique_ids(rows: DataFrame, id_column: str) -> DataFrame:
    """Give each row a unique 64-bit id, and store the rows so that retries cannot change it."""
    return materialize(
        rows.withColumn(id_column, monotonically_increasing_id()), id_column
    )


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent steps a few at a time, so that none has to wait while another idles.

    All of them have ended by the time this returns or raises.
    """
    in_callers_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor() as pool:
        running = [pool.submit(in_callers_job_group(step)) for step in steps]
    return [step.result() for step in running]
