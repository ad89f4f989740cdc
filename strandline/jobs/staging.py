"""Staged table loads: resumable ingestion of large files and incremental appends of small ones."""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from strandline.functions.columns import set_hash
from strandline.jobs.ingest import (
    PairedTables,
    parse_with_report,
    store_pairs,
    store_quarantine,
)
from strandline.operators.pairing import is_mate_file
from strandline.operators.staging import fill_missing_file_metrics, list_staged_files
from strandline.reporting import log
from strandline.sources import filesystem
from strandline.sources.fastq import FASTQ
from strandline.sources.files import FileSource, create_path_table, read_whole_files
from strandline.sources.large_files import create_large_file_reader
from strandline.sources.records import RecordFormat, split_records
from strandline.sources.stored import StoredTable, read_table_metadata
from strandline.tables import MALFORMED_LINES
from strandline.workspace import temporary_tables

FILES_PER_BATCH = 1000
LOADED = "loaded"


class StagingConflict(ValueError):
    """Raised when a staging directory was created for a different set of input files."""


def ingest_large_files(
    spark: SparkSession,
    source: FileSource,
    staging: str,
    record_format: RecordFormat = FASTQ,
    files_per_batch: int = FILES_PER_BATCH,
    max_files: int | None = None,
) -> DataFrame:
    """Load very large files, read in splits, into a staged table and return it.

    ``source`` is a list of paths or a table of blocks. Files are loaded ``files_per_batch`` at a
    time, and each batch is committed together with its file list. A later call with the same paths
    therefore resumes after a failure or after reaching ``max_files``. Once all files are loaded,
    it just returns the table. A call with different paths raises ``StagingConflict``.
    """
    reader = create_large_file_reader(spark, source)
    requested_df = reader.paths()
    properties = {"files": _fingerprint(requested_df)}
    table = StoredTable.open(spark, record_format.table_type, staging, properties)
    if read_table_metadata(spark, staging)["properties"] != properties:
        raise StagingConflict(f"{staging} was staged from another set of files")

    remaining = sys.maxsize if max_files is None else max_files
    while remaining > 0:
        pending_df = requested_df.join(
            table.ledger(LOADED, requested_df.schema), "file_path", "left_anti"
        )
        batch_size = min(files_per_batch, remaining)
        paths = [
            row.file_path for row in pending_df.orderBy("file_path").take(batch_size)
        ]
        if paths:
            with temporary_tables():
                records_df = reader.where(col("file_path").isin(paths)).records(
                    record_format
                )
                parsed_df, report = parse_with_report(records_df, record_format)
                table.add_batch(
                    parsed_df,
                    ledgers={LOADED: create_path_table(spark, paths).coalesce(1)},
                )
            report.log()
            log.info("staged %d files in %s", len(paths), staging)
        if len(paths) < batch_size:
            break
        remaining -= batch_size
    return table.load()


def _fingerprint(paths_df: DataFrame) -> str:
    """Return the count and an order-independent 128-bit hash of a set of paths."""
    n_paths, hash_parts = paths_df.agg(count("*"), set_hash("file_path")).first()
    return ":".join(map(str, (n_paths, *hash_parts)))


def check_large_files(
    spark: SparkSession, source: FileSource, record_format: RecordFormat = FASTQ
) -> DataFrame:
    """Count the malformed, invalid and valid records of each large file, without staging them."""
    reader = create_large_file_reader(spark, source)
    is_well_formed = col("reason").isNull()
    is_valid = col("is_valid")
    fields = dict(record_format.parse(when(is_well_formed, record_format.record)))
    counts_df = (
        reader.records(record_format)
        .withColumns(fields)
        .withColumn("is_valid", is_well_formed & record_format.table_type.is_valid())
        .groupBy("file_path")
        .agg(
            count_if(~is_well_formed).alias("n_malformed"),
            count_if(is_well_formed & ~is_valid).alias("n_invalid"),
            count_if(is_valid).alias("n_valid"),
            F.sum(when(is_valid, col("length"))).alias("valid_bases"),
        )
    )
    return fill_missing_file_metrics(reader.paths(), counts_df)


def quarantine_large_files(
    spark: SparkSession,
    source: FileSource,
    output: str,
    record_format: RecordFormat = FASTQ,
) -> DataFrame:
    """Write the malformed records that ``ingest_large_files`` skips, with their line numbers."""
    reader = create_large_file_reader(spark, source)
    filesystem.require_paths_absent(spark, output)
    with temporary_tables():
        return store_quarantine(
            reader.malformed(record_format), MALFORMED_LINES, output
        )


def ingest_large_pairs(
    spark: SparkSession,
    source: FileSource,
    output: str,
    record_format: RecordFormat = FASTQ,
) -> PairedTables:
    """Load very large ``_R1`` and ``_R2`` files into ``output/pairs`` and ``output/orphans``.

    ``source`` is a list of paths or a table of blocks. Files that are not mate files are ignored.
    """
    reader = create_large_file_reader(spark, source).where(
        is_mate_file(col("file_path"))
    )
    filesystem.require_paths_absent(spark, output)
    return store_pairs(
        reader.records(record_format), record_format, reader.paths(), output
    )


def append_new_files(
    spark: SparkSession,
    source: FileSource,
    target: str,
    record_format: RecordFormat = FASTQ,
) -> DataFrame:
    """Append the files not yet loaded into a stored table, and return the table.

    Previously loaded paths are skipped before parsing, even if their content has changed.
    """
    table = StoredTable.open(spark, record_format.table_type, target)
    loaded_files_df = list_staged_files(table.load())
    new_files_df = read_whole_files(spark, source).join(
        loaded_files_df, "file_path", "left_anti"
    )
    parsed_df, report = parse_with_report(
        split_records(new_files_df, record_format), record_format
    )
    table.append(parsed_df)
    report.log()
    return table.load()
