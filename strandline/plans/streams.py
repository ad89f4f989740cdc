"""Queries that replay a table through a streaming job in three micro-batches, with one restart."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from strandline.operators.pairing import summarize_pairing_progress
from strandline.plans.reports import (
    flatten_features,
    flatten_reads,
    compute_read_totals,
)
from strandline.sources.dataset import read_archives, read_table
from strandline.sources.stored import load_table
from strandline.streaming import ingest, monitors
from strandline.streaming.arrivals import replay_table
from strandline.tables import INDEXED_FEATURES, READ_PAIRS, READS, TableType
from strandline.workspace import new_scratch_path


def _run_stream_and_load(
    source_df: DataFrame,
    job: Callable[..., DataStreamWriter],
    table_type: TableType,
    **options
) -> DataFrame:
    spark = source_df.sparkSession
    output_path = new_scratch_path(spark, table_type.name)
    replay_table(source_df, partial(job, output=output_path, **options))
    return load_table(spark, table_type, output_path)


def stream_fastq_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the small FASTQ files into a read table, ingesting each path exactly once.

    Returns the final table, which matches the output of ``fastq_small_files_ingest``.
    """
    files = read_table(spark, data_dir, "fastq_files")
    quarantine_path = new_scratch_path(spark, "quarantine")
    return flatten_reads(
        _run_stream_and_load(
            files, ingest.follow_files, READS, quarantine=quarantine_path
        )
    )


def stream_archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream archives into a read table, replacing a member when a more complete copy arrives.

    Returns one row per file in the final table with its read count, base count and score sum.
    """
    archives = read_archives(spark, data_dir, "fastq")

    def reread_archives(paths: list[str]) -> DataFrame:
        return archives.where(col("file_path").isin(paths))

    return compute_read_totals(
        _run_stream_and_load(
            archives, ingest.follow_archives, READS, reread=reread_archives
        )
    )


def stream_mate_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair reads from a stream of mate files, regardless of the delay between a sample's two files.

    Returns one row per sample with its final pair count and each mate's count of unmatched reads.
    """
    files = read_table(spark, data_dir, "fastq_files")
    reads_path = new_scratch_path(spark, "arrived")
    pairs = _run_stream_and_load(
        files, ingest.follow_mate_files, READ_PAIRS, arrived_reads=reads_path
    )
    return summarize_pairing_progress(load_table(spark, READS, reads_path), pairs)


def stream_region_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream an annotation tool's region files into a feature table.

    Returns the final table, which matches the output of ``region_files_to_features``.
    """
    files = read_table(spark, data_dir, "region_files")
    return flatten_features(
        _run_stream_and_load(files, ingest.follow_region_files, INDEXED_FEATURES)
    )


def stream_reads_qc_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running counts of valid reads and rule violations to detect bad files during ingestion.

    Returns the final counts, which match the output of ``reads_qc_by_file``.
    """
    reads = read_table(spark, data_dir, "seq_reads")
    return _run_stream_and_load(reads, monitors.monitor_reads, monitors.READ_QUALITY)


def stream_annotation_outcomes_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly success and failure counts from the annotation log stream.

    Returns one row per hour in which attempts started. Late-arriving rows update their hour, and
    duplicate rows are counted once.
    """
    annotation_runs = read_table(spark, data_dir, "annotation_runs")
    return _run_stream_and_load(
        annotation_runs, monitors.monitor_outcomes, monitors.HOURLY_OUTCOMES
    )


def stream_annotation_status_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each genome's latest annotation status from the annotation log stream.

    Returns one row per genome with its latest attempt. A late-arriving older attempt never
    overwrites a newer one.
    """
    annotation_runs = read_table(spark, data_dir, "annotation_runs")
    return _run_stream_and_load(
        annotation_runs, monitors.monitor_status, monitors.GENOME_STATUS
    )
