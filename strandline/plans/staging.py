"""Queries that ingest large files and that manage and inspect stored tables."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    struct,
    zeroifnull,
)

from strandline.functions.quality import score_sum, format_scores
from strandline.jobs.delivery import clean_pairs
from strandline.jobs.staging import (
    append_new_files,
    check_large_files,
    ingest_large_files,
    ingest_large_pairs,
    quarantine_large_files,
)
from strandline.operators import staging
from strandline.operators.pairing import with_occurrence
from strandline.operators.versions import diff_by_file
from strandline.plans.reads import ADAPTER
from strandline.plans.reports import SEQUENCE_COLUMNS, flat_mate_columns, flatten_reads
from strandline.sources.dataset import read_table
from strandline.sources.fasta import FASTA_CONTIGS
from strandline.sources.fastq import FASTQ, fastq_format
from strandline.sources.files import read_whole_files
from strandline.sources.records import parse_files
from strandline.sources.stored import read_table_metadata, load_table, store_table
from strandline.tables import (
    READS,
    RECORD_KEY,
    SEQUENCE_TYPES,
    TableType,
    TableTypeError,
)
from strandline.workspace import run_concurrently, new_scratch_path


def fastq_big_files_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the large FASTQ files into a staged read table without loading a whole file in one task.

    Returns one row per read. ``record_id`` increases monotonically within a file, with large gaps.
    """
    blocks = read_table(spark, data_dir, "fastq_blocks")
    return flatten_reads(
        ingest_large_files(spark, blocks, new_scratch_path(spark, "staged"))
    )


def fastq_big_files_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demonstrate resumable large-file ingestion: load half the files, resume, then rerun.

    Returns one row per file with its final staged read and base counts, which match those of an
    uninterrupted load.
    """
    blocks = read_table(spark, data_dir, "fastq_blocks")
    staging_path = new_scratch_path(spark, "staged")
    files = staging.list_staged_files(blocks)
    ingest_large_files(spark, blocks, staging_path, max_files=files.count() // 2)
    ingest_large_files(spark, blocks, staging_path)
    reads = ingest_large_files(spark, blocks, staging_path)
    agg_exprs = count("*").alias("n_reads"), F.sum("length").alias("n_bases")
    return staging.fill_missing_file_metrics(
        files, reads.groupBy("file_path").agg(*agg_exprs)
    )


def fastq_big_files_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the large FASTQ files before staging.

    Returns one row per file with its malformed, invalid and valid record counts, and the number of
    bases in valid records.
    """
    return check_large_files(spark, read_table(spark, data_dir, "fastq_blocks"))


def fastq_big_files_malformed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the malformed records in the large FASTQ files.

    Returns one row per record with its 1-based starting line number, rejection reason, line count
    and a short excerpt.
    """
    blocks = read_table(spark, data_dir, "fastq_blocks")
    return quarantine_large_files(spark, blocks, new_scratch_path(spark, "quarantine"))


def fastq_big_files_offset_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest large FASTQ files with mixed quality encodings, detecting Phred offset 33 or 64 per file.

    Returns one row per read with its file's offset. A single low score anywhere in a file sets the
    offset to 33 for the whole file.
    """
    blocks = read_table(spark, data_dir, "fastq_mate_blocks")
    staging_path = new_scratch_path(spark, "staged")
    reads = ingest_large_files(
        spark, blocks, staging_path, fastq_format("detect", keep_offset=True)
    )
    scores = format_scores(col("quality_scores")).alias("scores")
    return reads.select(*RECORD_KEY, *SEQUENCE_COLUMNS, "quality_offset", scores)


def fastq_big_files_paired_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the large ``_R1`` and ``_R2`` files into a read-pair table.

    Returns one row per pair. Mates are matched by id regardless of position; ``occurrence``
    distinguishes pairs that share an id within a sample. Orphan reads are stored separately.
    """
    blocks = read_table(spark, data_dir, "fastq_mate_blocks")
    pairs = with_occurrence(
        ingest_large_pairs(spark, blocks, new_scratch_path(spark, "paired")).pairs
    )
    pair_id = col("seq_id").alias("pair_id")
    return pairs.select(
        "sample_path", pair_id, "occurrence", *RECORD_KEY, *flat_mate_columns()
    )


def fastq_delivery_clean_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, trim and deduplicate the large paired-end files, and store the clean pairs.

    Returns one row per sample that reconciles all its reads: counts of orphans and of invalid,
    short, single, duplicate and clean pairs, plus the base count and score sum of the clean pairs.
    """
    blocks = read_table(spark, data_dir, "fastq_mate_blocks")
    return clean_pairs(
        spark, blocks, new_scratch_path(spark, "delivery"), ADAPTER
    ).account


def fasta_big_files_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the large FASTA files into a staged contig table without loading a whole file in one task.

    Returns one row per record with its full sequence. ``record_id`` increases monotonically within
    a file, with large gaps.
    """
    blocks = read_table(spark, data_dir, "fasta_blocks")
    contigs = ingest_large_files(
        spark, blocks, new_scratch_path(spark, "staged"), FASTA_CONTIGS
    )
    return contigs.select(*RECORD_KEY, *SEQUENCE_COLUMNS)


def staged_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the source files in the read table, with counts that expose duplicate appends.

    Returns one row per file with its counts of rows, distinct records and distinct read ids.
    """
    return staging.build_file_inventory(read_table(spark, data_dir, "seq_reads"))


def staged_table_reuse_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each ingest request can reuse the data already staged for its run.

    Returns one row per request with its missing and extra file counts. ``decision`` is 'load' if
    nothing is staged, 'reuse' if the staged files match the request exactly, and 'conflict'
    otherwise.
    """
    requests = read_table(spark, data_dir, "ingest_requests")
    return staging.classify_staging_reuse(
        requests, read_table(spark, data_dir, "seq_reads")
    )


def pending_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ingestion backlog: requested files that are not yet in the read table.

    Returns one row per path with its request count, first request time and whether it is splittable.
    """
    requests = read_table(spark, data_dir, "ingest_requests")
    return staging.find_unstaged_files(
        requests, read_table(spark, data_dir, "seq_reads")
    )


def reads_append_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new FASTQ files to a copy of the read table twice to demonstrate idempotency.

    Files already in the table are skipped, so the second run adds nothing. Returns one row per file
    in the final table, with its ``origin`` ('staged' or 'added'), row count and total sequence
    length.
    """
    existing_df = read_table(spark, data_dir, "seq_reads")
    target_path = new_scratch_path(spark, "reads")
    files = read_table(spark, data_dir, "fastq_files")
    store_table(existing_df, READS, target_path)
    append_new_files(spark, files, target_path)
    updated_df = append_new_files(spark, files, target_path)
    totals = updated_df.groupBy("file_path").agg(
        count("*").alias("n_rows"),
        zeroifnull(F.sum(length("sequence"))).alias("n_letters"),
    )
    staged_files = staging.list_staged_files(existing_df).withColumn(
        "origin", lit("staged")
    )
    return staged_files.join(totals, "file_path", "right").fillna({"origin": "added"})


def staged_reads_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the incoming FASTQ files against the reads staged under the same paths.

    Appends skip existing paths, so a corrected file would otherwise go undetected. Returns one row
    per incoming file that has reads; see ``diff_by_file``.
    """
    incoming_df = parse_files(
        read_whole_files(spark, read_table(spark, data_dir, "fastq_files")), FASTQ
    )
    return diff_by_file(read_table(spark, data_dir, "seq_reads"), incoming_df, READS)


def _store_typed_copies(spark: SparkSession, data_dir: str) -> list[str]:
    """Write typed copies of the four sequence tables and return their paths."""

    def store_copy(table_type: TableType) -> str:
        path = new_scratch_path(spark, table_type.name)
        store_table(read_table(spark, data_dir, table_type.name), table_type, path)
        return path

    return run_concurrently(
        spark, [partial(store_copy, table_type) for table_type in SEQUENCE_TYPES]
    )


def typed_tables_store_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the four sequence tables through typed Parquet.

    Returns one row per table and file, with totals of the reloaded rows for comparison with the
    originals.
    """

    def compute_totals(table_type: TableType, path: str) -> DataFrame:
        df = load_table(spark, table_type, path)
        sequence_lengths = [
            length(name) for name in df.columns if name.startswith("sequence")
        ]
        score_sums = [score_sum(name) for name in df.columns if "scores" in name]
        return df.groupBy(lit(table_type.name).alias("table_name"), "file_path").agg(
            count("*").alias("n_rows"),
            count_if(col("sequence").isNull()).alias("n_null_sequences"),
            F.sum(sum(map(zeroifnull, sequence_lengths))).alias("n_letters"),
            F.sum(sum(score_sums, lit(0))).alias("score_sum"),
        )

    paths = _store_typed_copies(spark, data_dir)
    return reduce(DataFrame.unionByName, map(compute_totals, SEQUENCE_TYPES, paths))


def typed_tables_load_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to load each stored sequence table as every type; only the matching type should succeed.

    The type check prevents proteins from being loaded as contigs even though their schemas match.
    Returns one row per attempt, with the loaded row count and the columns in the table's metadata.
    """
    attempts = []
    for stored_type, path in zip(SEQUENCE_TYPES, _store_typed_copies(spark, data_dir)):
        stored_columns = [
            field["name"]
            for field in read_table_metadata(spark, path)["schema"]["fields"]
        ]
        for requested_type in SEQUENCE_TYPES:
            try:
                is_loaded, n_rows = (
                    True,
                    load_table(spark, requested_type, path).groupBy().count().scalar(),
                )
            except TableTypeError:
                is_loaded, n_rows = False, lit(None).cast("bigint")
            attempts.append(
                struct(
                    lit(stored_type.name).alias("stored_type"),
                    lit(requested_type.name).alias("requested_type"),
                    lit(is_loaded).alias("loaded"),
                    n_rows.alias("n_rows"),
                    lit(",".join(stored_columns)).alias("stored_columns"),
                )
            )
    return spark.range(1, numPartitions=1).select(inline(array(*attempts)))
