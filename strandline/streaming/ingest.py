"""Streaming ingestion of files (``file_path``, ``body``) into read and feature tables."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, sha2, struct
from pyspark.sql.streaming import DataStreamWriter

from strandline.operators import pairing
from strandline.operators.layout import fan_out
from strandline.sources.archives import SEQUENCE_MARKER, read_members
from strandline.sources.fastq import FASTQ
from strandline.sources.files import files_at
from strandline.sources.genbank import extract_features, is_region_file
from strandline.sources.records import (
    RecordFormat,
    malformed_records,
    parse_files,
    parse_records,
    split_records,
)
from strandline.sources.stored import REPLACED, StoredTable
from strandline.streaming.sinks import cached, foreach_batch_idempotent
from strandline.tables import INDEXED_FEATURES, MALFORMED_RECORDS, READ_PAIRS, READS
from strandline.workspace import run_concurrently, temporary_tables

ARRIVED = "arrived"
_MEMBER_COPY_COLUMNS = ("file_path", "n_chars", "digest", "archive_path")


def _deduplicate_by_path(files: DataFrame) -> DataFrame:
    """Deduplicate files by path, with no watermark. State holds one key per file, not its body."""
    return files.select("file_path", "body").dropDuplicates(["file_path"])


def follow_files(
    files: DataFrame,
    checkpoint: str,
    output: str,
    quarantine: str,
    record_format: RecordFormat = FASTQ,
) -> DataStreamWriter:
    """Append incoming files, deduplicated by path, to a typed table; quarantine malformed records."""
    table = StoredTable.open(files.sparkSession, record_format.table_type, output)
    quarantine_table = StoredTable.open(
        files.sparkSession, MALFORMED_RECORDS, quarantine
    )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as records:
            writes = [
                partial(target.add_batch, transform(records, record_format), batch_id)
                for target, transform in (
                    (table, parse_records),
                    (quarantine_table, malformed_records),
                )
                if not target.has_batch(batch_id)
            ]
            run_concurrently(records.sparkSession, writes)

    records = split_records(_deduplicate_by_path(files), record_format)
    return foreach_batch_idempotent(
        records, checkpoint, [table, quarantine_table], append_batch
    )


def follow_archives(
    archives: DataFrame,
    checkpoint: str,
    output: str,
    record_format: RecordFormat = FASTQ,
    reread: Callable[[list[str]], DataFrame] | None = None,
    marker: str = SEQUENCE_MARKER,
) -> DataStreamWriter:
    """Upsert archive members into a typed table, keeping the longest copy of each seen so far.

    The table's ledger records the size, digest and archive of each selected copy, which is enough
    for nearly every later comparison. An earlier archive is re-read only to break a tie between
    different copies of equal size, so archives must stay in place. ``reread`` loads a list of
    archive paths as a file DataFrame; by default it expects the full paths from ``watch_files``.
    """
    spark = archives.sparkSession
    table = StoredTable.open(spark, record_format.table_type, output)
    reread = reread or partial(files_at, spark)

    def extract_members(files: DataFrame) -> DataFrame:
        metadata_cols = {"n_chars": length("body"), "digest": sha2("body", 256)}
        return read_members(spark, files, marker).withColumns(metadata_cols)

    def upsert_batch(members: DataFrame, batch_id: int) -> None:
        best_copy = F.min(struct(-col("n_chars"), "body", *_MEMBER_COPY_COLUMNS)).alias(
            "best"
        )
        best_by_path = members.groupBy("file_path").agg(best_copy).select("best.*")
        with cached(best_by_path.select("body", *_MEMBER_COPY_COLUMNS)) as updates:
            if table.has_ledger(REPLACED):
                ledger = table.ledger(
                    REPLACED, updates.select(*_MEMBER_COPY_COLUMNS).schema
                ).drop("batch")
                updates = _filter_superseding_copies(
                    updates, ledger, lambda paths: extract_members(reread(paths))
                )
            table.upsert(
                parse_files(updates, record_format),
                batch_id,
                units=updates.select(*_MEMBER_COPY_COLUMNS),
            )

    return foreach_batch_idempotent(
        extract_members(archives), checkpoint, [table], upsert_batch
    )


def _filter_superseding_copies(
    copies: DataFrame, ledger: DataFrame, load_members: Callable[[list[str]], DataFrame]
) -> DataFrame:
    """Return the copies that supersede every ledger entry for the same path.

    The longer copy takes precedence; ties go to the lexicographically smaller body.
    """

    def prefix_columns(df: DataFrame) -> DataFrame:
        return df.toDF(*(f"held_{name}" for name in df.columns))

    same_path, same_size, same_digest = (
        col(name) == col(f"held_{name}") for name in _MEMBER_COPY_COLUMNS[:3]
    )
    is_shorter = col("n_chars") < col("held_n_chars")
    candidates = copies.join(
        prefix_columns(ledger), same_path & (is_shorter | same_digest), "left_anti"
    )
    ties = candidates.join(prefix_columns(ledger), same_path & same_size).select(
        "held_archive_path"
    )
    if not (archive_paths := ties.distinct().toArrow()[0].to_pylist()):
        return candidates
    loses_tiebreak = same_path & same_size & (col("body") > col("held_body"))
    return candidates.join(
        prefix_columns(load_members(archive_paths)), loses_tiebreak, "left_anti"
    )


def follow_mate_files(
    files: DataFrame, checkpoint: str, output: str, arrived_reads: str
) -> DataStreamWriter:
    """Maintain a paired-read table from ``_R1`` and ``_R2`` files that arrive in any order.

    Reads are staged in the stored table ``arrived_reads`` rather than in memory. Each batch
    recomputes the pairs of the samples it affects, because a new file for a sample can change
    which reads are paired. Batches before the first file of those samples are not scanned.
    """
    pairs_table = StoredTable.open(files.sparkSession, READ_PAIRS, output)
    reads_table = StoredTable.open(files.sparkSession, READS, arrived_reads)
    sample_path = pairing.extract_sample_path(col("file_path")).alias("sample_path")

    def pair_affected_samples(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as new_files:
            new_paths = new_files.select("file_path", sample_path)
            if not reads_table.has_batch(batch_id):
                reads_table.add_batch(
                    parse_files(new_files, FASTQ), batch_id, {ARRIVED: new_paths}
                )
        ledger = reads_table.ledger(ARRIVED, new_paths.schema)
        affected_files = ledger.join(
            ledger.where(col("batch") == batch_id), "sample_path", "left_semi"
        )
        affected_reads = (
            reads_table.history()
            .where(
                col("batch").between(
                    affected_files.agg(F.min("batch")).first()[0], batch_id
                )
            )
            .join(affected_files, "file_path", "left_semi")
        )
        with temporary_tables():
            matched = pairing.match_mates(READS.project(affected_reads)).where(
                "is_pair"
            )
            pairs_table.upsert(
                READ_PAIRS.project(matched),
                batch_id,
                units=affected_files.select("file_path"),
            )

    mate_files = _deduplicate_by_path(
        files.where(pairing.is_mate_file(col("file_path")))
    )
    return foreach_batch_idempotent(
        mate_files, checkpoint, [pairs_table], pair_affected_samples
    )


def follow_region_files(
    files: DataFrame, checkpoint: str, output: str
) -> DataStreamWriter:
    """Append the features of each incoming region file to a feature table.

    Paths are relative to the result directory; files that are not region files are ignored. The
    file source emits each path once, so the query needs no deduplication state.
    """
    table = StoredTable.open(files.sparkSession, INDEXED_FEATURES, output)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.add_batch(extract_features(fan_out(batch_df)), batch_id)

    region_files = files.where(is_region_file(col("file_path"))).select(
        "file_path", "body"
    )
    return foreach_batch_idempotent(region_files, checkpoint, [table], append_batch)
