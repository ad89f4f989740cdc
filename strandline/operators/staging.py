"""Inventory a staged read table and reconcile it with staging requests.

Requests have one row per listed path: ``request_id``, ``run_dir``, ``file_path`` and
``requested_at``. Paths are compared exactly, without normalization.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, when, zeroifnull

from strandline.functions.paths import parent_folder
from strandline.operators.skew import salted_join


def list_staged_files(staged: DataFrame) -> DataFrame:
    """Return the distinct ``file_path`` values of a table, scanning only that column."""
    return staged.select("file_path").distinct()


def fill_missing_file_metrics(files: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return per-file metrics for all ``files``, filling missing values with zero."""
    return files.select("file_path").join(metrics, "file_path", "left").fillna(0)


def build_file_inventory(staged: DataFrame) -> DataFrame:
    """Count rows, distinct records and distinct IDs per file; ``n_repeated`` shows duplicate appends."""
    n_rows = count("*")
    n_records = count_distinct("record_id")
    return staged.groupBy("file_path").agg(
        n_rows.alias("n_rows"),
        n_records.alias("n_records"),
        (n_rows - n_records).alias("n_repeated"),
        count_distinct("seq_id").alias("n_ids"),
    )


def classify_staging_reuse(requests: DataFrame, staged: DataFrame) -> DataFrame:
    """Classify each request as 'load' (run not staged), 'reuse' (same files) or 'conflict'.

    Missing and extra file counts are derived from the size of the intersection, which avoids
    joining each request to every file of its run.
    """
    staged_files = list_staged_files(staged).withColumn(
        "run_dir", parent_folder(col("file_path"))
    )
    request_counts = (
        requests.select("request_id", "run_dir", "file_path")
        .distinct()
        .join(
            staged_files.withColumn("is_staged", lit(True)),
            ["run_dir", "file_path"],
            "left",
        )
        .groupBy("request_id", "run_dir")
        .agg(
            count("file_path").alias("n_requested"),
            count("is_staged").alias("n_common"),
        )
    )
    staged_counts = staged_files.groupBy("run_dir").agg(count("*").alias("n_staged"))
    n_staged = zeroifnull("n_staged")
    n_missing = col("n_requested") - col("n_common")
    n_extra = n_staged - col("n_common")
    decision = when(n_staged == 0, "load").when(n_missing + n_extra == 0, "reuse")
    return salted_join(request_counts, staged_counts, ["run_dir"], "left").select(
        "request_id",
        "run_dir",
        "n_requested",
        n_staged.alias("n_staged"),
        n_missing.alias("n_missing"),
        n_extra.alias("n_extra"),
        decision.otherwise("conflict").alias("decision"),
    )


def find_unstaged_files(requests: DataFrame, staged: DataFrame) -> DataFrame:
    """Return requested files that are not staged, flagging gzip files as not ``splittable``."""
    return (
        requests.dropna(subset="file_path")
        .groupBy("file_path")
        .agg(
            count_distinct("request_id").alias("n_requests"),
            F.min("requested_at").alias("first_requested_at"),
        )
        .join(list_staged_files(staged), "file_path", "left_anti")
        .withColumn("splittable", ~col("file_path").endswith(".gz"))
    )
