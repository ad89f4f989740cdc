"""Select genomes for batch annotation and summarize the outcomes of annotation attempts.

A file listing has the columns ``file_path``, ``size_bytes`` and ``modified_at``. The run log has
one row per attempt, possibly duplicated, with ``run_id``, ``batch_id``, ``input_path``,
``started_at`` and ``exit_code``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    day,
    hour,
    left,
    length,
    lit,
    make_timestamp_ntz,
    month,
    struct,
    when,
    year,
    zeroifnull,
)

from strandline.functions.paths import extension, file_name, parent_folder
from strandline.operators.skew import with_group_aggregates
from strandline.reporting import first_matching_reason

# GenBank and FASTA file extensions accepted by annotation tools.
GENOME_EXTENSIONS = ("gbff", "gb", "gbk", "fasta", "faa", "fa")
STATUSES = ("succeeded", "failed", "lost")


def genome_files(listing: DataFrame, output: str) -> DataFrame:
    """Filter to genome files and add ``extension`` and an ``output_path`` under ``output``."""
    path, ext = col("file_path"), col("extension")
    stem = left(path, length(path) - length(ext) - 1)
    return (
        listing.withColumn("extension", extension(path))
        .where(ext.isin(*GENOME_EXTENSIONS) & ~file_name(path).startswith("."))
        .withColumn("output_path", concat(lit(f"{output}/"), stem))
    )


def has_output_collision() -> Column:
    """Flag genomes that share an output path. Each path has at most one genome per extension."""
    return count("*").over(Window.partitionBy("output_path")) > 1


def manifest(listing: DataFrame, output: str) -> DataFrame:
    """Build a genome manifest with output paths, per-directory counts and collision flags."""
    genomes = genome_files(listing.select("file_path", "size_bytes"), output)
    with_input_dir = genomes.withColumn("input_dir", parent_folder(col("file_path")))
    return with_group_aggregates(
        with_input_dir, ["input_dir"], count("*").alias("n_in_dir")
    ).select(
        "file_path",
        "input_dir",
        "extension",
        "size_bytes",
        "output_path",
        "n_in_dir",
        has_output_collision().alias("collides"),
    )


def _last_attempt() -> Column:
    return F.max(struct("started_at", "run_id", "batch_id", "exit_code")).alias("last")


def _aggregate_attempts(log: DataFrame, *keys: str) -> DataFrame:
    return log.groupBy(*keys).agg(
        _last_attempt(), count_distinct("run_id").alias("n_attempts")
    )


def summarize_batches(log: DataFrame) -> DataFrame:
    """Count successes and failures per batch, using each genome's latest attempt in the batch."""
    succeeded = col("last.exit_code").eqNullSafe(0)
    return (
        _aggregate_attempts(log, "batch_id", "input_path")
        .groupBy("batch_id")
        .agg(
            count("*").alias("n_genomes"),
            count_if(succeeded).alias("n_succeeded"),
            count_if(~succeeded).alias("n_failed"),
            F.sum("n_attempts").alias("n_attempts"),
        )
    )


def find_genomes_to_retry(listing: DataFrame, log: DataFrame, output: str) -> DataFrame:
    """Return genomes that never ran, failed their latest attempt, or changed since succeeding."""
    attempts = _aggregate_attempts(log, "input_path").withColumnRenamed(
        "input_path", "file_path"
    )
    reasons = {
        "never_run": col("last").isNull(),
        "failed": ~col("last.exit_code").eqNullSafe(0),
        "changed": col("modified_at") > col("last.started_at"),
    }
    return (
        genome_files(listing, output)
        .join(attempts, "file_path", "left")
        .select(
            "file_path",
            "output_path",
            first_matching_reason(reasons).alias("reason"),
            zeroifnull("n_attempts").alias("n_attempts"),
            col("last.run_id").alias("last_run_id"),
            col("last.exit_code").alias("last_exit_code"),
        )
        .dropna(subset="reason")
    )


def _status_from_exit_code(exit_code: Column) -> Column:
    return (
        when(exit_code == 0, "succeeded")
        .when(exit_code.isNull(), "lost")
        .otherwise("failed")
    )


def _attempt_counts() -> list[Column]:
    status = _status_from_exit_code(col("exit_code"))
    status_counts = [count_if(status == name).alias(f"n_{name}") for name in STATUSES]
    return [count("*").alias("n_attempts"), *status_counts]


def get_latest_status(log: DataFrame) -> DataFrame:
    """Return each genome's latest attempt and its ``status``, from a static or streaming log."""
    return (
        log.groupBy("input_path")
        .agg(_last_attempt())
        .select(
            "input_path",
            "last.run_id",
            "last.batch_id",
            "last.started_at",
            _status_from_exit_code(col("last.exit_code")).alias("status"),
        )
    )


def count_hourly_outcomes(log: DataFrame) -> DataFrame:
    """Count attempts by start hour and status, from a static or streaming log."""
    time_parts = [extract("started_at") for extract in (year, month, day, hour)]
    hour_start = make_timestamp_ntz(*time_parts, lit(0), lit(0))
    return (
        log.select("run_id", "started_at", "exit_code")
        .dropDuplicates(["run_id"])
        .groupBy(hour_start.alias("hour_start"))
        .agg(*_attempt_counts())
    )


def summarize_cost_by_params(log: DataFrame) -> DataFrame:
    """Aggregate status counts and durations by ``extra_params``, treating null as ''.

    ``mean_seconds`` and ``longest_seconds`` cover successful attempts only. ``wasted_seconds`` is
    the total duration of failed attempts.
    """
    duration = (
        (col("finished_at") - col("started_at")).cast("decimal(20,6)").cast("double")
    )
    success_seconds = when(col("exit_code") == 0, col("seconds"))
    failure_seconds = when(col("exit_code") != 0, col("seconds"))
    return (
        log.select("run_id", "extra_params", "exit_code", duration.alias("seconds"))
        .fillna({"extra_params": ""})
        .distinct()
        .groupBy("extra_params")
        .agg(
            *_attempt_counts(),
            avg(success_seconds).alias("mean_seconds"),
            F.max(success_seconds).alias("longest_seconds"),
            zeroifnull(F.sum(failure_seconds)).alias("wasted_seconds"),
        )
    )
