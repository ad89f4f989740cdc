"""Ingest small files, and archives of small files, into typed tables."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from strandline.functions.paths import extension
from strandline.jobs.validate import ValidationResult, store_by_validity
from strandline.operators import pairing
from strandline.reporting import DropReport, log
from strandline.sources import filesystem
from strandline.sources.archives import (
    PATH_SEPARATOR,
    SEQUENCE_MARKER,
    deduplicate_members,
    read_members,
    write_archive,
)
from strandline.sources.fasta import (
    CONTIG_EXTENSIONS,
    FASTA_CONTIGS,
    FASTA_PROTEINS,
    PROTEIN_EXTENSIONS,
)
from strandline.sources.fastq import FASTQ
from strandline.sources.files import FileSource, read_whole_files
from strandline.sources.records import (
    RecordFormat,
    malformed_records,
    parse_records,
    split_records,
)
from strandline.sources.stored import declare_table, store_table
from strandline.tables import MALFORMED_RECORDS, READ_PAIRS, READS, TableType
from strandline.workspace import run_concurrently, materialize, temporary_tables


class FastaTables(NamedTuple):
    """The contig and protein tables produced by a FASTA load."""

    contigs: DataFrame
    proteins: DataFrame


class PairedTables(NamedTuple):
    """The result of a paired-end load: pairs, orphan reads, and the reason for each orphan."""

    pairs: DataFrame
    orphans: DataFrame
    orphan_reasons: DataFrame


def parse_with_report(
    records: DataFrame, record_format: RecordFormat
) -> tuple[DataFrame, DropReport]:
    """Return typed rows and a malformed-record report to log after the rows have been written."""
    report = DropReport("malformed records", record_format.defects)
    return parse_records(report.keep_rest(records), record_format), report


def _parse_and_store(
    files: DataFrame,
    record_format: RecordFormat,
    output: str,
    partitions: int | None = None,
) -> DataFrame:
    rows, report = parse_with_report(split_records(files, record_format), record_format)
    stored = store_table(rows, record_format.table_type, output, partitions)
    report.log()
    return stored


def ingest_files(
    spark: SparkSession,
    source: FileSource,
    output: str,
    record_format: RecordFormat = FASTQ,
    partitions: int | None = None,
) -> DataFrame:
    """Load whole files, deduplicated by path, into a new typed table and return it.

    Malformed records never fail the job; they are counted in the log.
    """
    return _parse_and_store(
        read_whole_files(spark, source), record_format, output, partitions
    )


def quarantine_malformed(
    spark: SparkSession,
    source: FileSource,
    output: str,
    record_format: RecordFormat = FASTQ,
) -> DataFrame:
    """Store the malformed records that ``ingest_files`` drops, and log a count per reason."""
    records = split_records(read_whole_files(spark, source), record_format)
    return store_quarantine(
        malformed_records(records, record_format), MALFORMED_RECORDS, output
    )


def quarantine_archived(
    spark: SparkSession,
    source: FileSource,
    output: str,
    record_format: RecordFormat = FASTQ,
    marker: str = SEQUENCE_MARKER,
    separator: str = PATH_SEPARATOR,
) -> DataFrame:
    """Store the malformed records that ``ingest_archives`` drops, and log a count per reason."""
    files = deduplicate_members(read_members(spark, source, marker, separator))
    malformed = malformed_records(split_records(files, record_format), record_format)
    return store_quarantine(malformed, MALFORMED_RECORDS, output)


def store_quarantine(
    malformed: DataFrame, table_type: TableType, output: str
) -> DataFrame:
    """Store malformed records and log a count per reason (few enough to collect to the driver)."""
    stored = store_table(malformed, table_type, output)
    for reason, count in stored.groupBy("reason").count().collect():
        log.warning("quarantined records: %s=%d", reason, count)
    return stored


def ingest_fasta(spark: SparkSession, source: FileSource, output: str) -> FastaTables:
    """Load FASTA files into ``output/contigs`` and ``output/proteins``, routed by extension."""
    filesystem.require_paths_absent(spark, output)
    files = read_whole_files(spark, source)
    file_extension = extension(col("file_path"))
    contig_files, protein_files = (
        files.where(file_extension.isin(*extensions))
        for extensions in (CONTIG_EXTENSIONS, PROTEIN_EXTENSIONS)
    )
    loads = [
        partial(_parse_and_store, contig_files, FASTA_CONTIGS, f"{output}/contigs"),
        partial(_parse_and_store, protein_files, FASTA_PROTEINS, f"{output}/proteins"),
    ]
    return FastaTables(*run_concurrently(spark, loads))


def ingest_pairs(
    spark: SparkSession,
    source: FileSource,
    output: str,
    record_format: RecordFormat = FASTQ,
) -> PairedTables:
    """Load ``_R1`` and ``_R2`` files into ``output/pairs`` and ``output/orphans``."""
    filesystem.require_paths_absent(spark, output)
    files = read_whole_files(spark, source, with_empty=True)
    files = files.where(pairing.is_mate_file(col("file_path")))
    return store_pairs(
        split_records(files, record_format), record_format, files, output
    )


def store_pairs(
    records: DataFrame, record_format: RecordFormat, files: DataFrame, output: str
) -> PairedTables:
    """Parse the records of the mate ``files`` once, and store the resulting pairs and orphans."""
    reads, report = parse_with_report(records, record_format)
    with temporary_tables():
        tables = _store_matches(
            pairing.match_mates(materialize(reads, "mates")), files, output
        )
    report.log()
    return tables


def pair_reads(reads: DataFrame, output: str) -> PairedTables:
    """Pair a read table's ``_R1`` and ``_R2`` files into ``output/pairs`` and ``output/orphans``.

    Supports mate files of any size once they have been staged.
    """
    filesystem.require_paths_absent(reads.sparkSession, output)
    mates = reads.where(pairing.is_mate_file(col("file_path")))
    with temporary_tables():
        return _store_matches(pairing.match_mates(mates), mates, output)


def _store_matches(matches: DataFrame, files: DataFrame, output: str) -> PairedTables:
    spark = matches.sparkSession
    # Pairs are most of the data, so write them once and rename their partition into place.
    # Orphans have a narrower schema, so they are copied out of the hidden staging folder.
    matches.write.partitionBy("is_pair").parquet(f"{output}/_matches")
    paired_path, unmatched_path = (
        f"{output}/_matches/is_pair={value}" for value in ("true", "false")
    )
    filesystem.make_directory(spark, paired_path)
    filesystem.publish(spark, paired_path, f"{output}/pairs")
    pairs = declare_table(spark, READ_PAIRS, f"{output}/pairs")
    unmatched = READS.project(declare_table(spark, READ_PAIRS, unmatched_path))
    orphans = store_table(unmatched, READS, f"{output}/orphans")
    return PairedTables(pairs, orphans, pairing.orphan_reasons(orphans, pairs, files))


def pack_files(
    spark: SparkSession,
    source: FileSource,
    output: str,
    n_parts: int | None = None,
    marker: str = SEQUENCE_MARKER,
    separator: str = PATH_SEPARATOR,
) -> DataFrame:
    """Pack whole files, including empty ones, into a new archive folder; return them as read back.

    ``marker`` starts each member and ``separator`` terminates its path; both are literal strings.
    """
    files = read_whole_files(spark, source, with_empty=True)
    return write_archive(files, output, marker, n_parts, separator)


def ingest_archives(
    spark: SparkSession,
    source: FileSource,
    staging: str | None = None,
    record_format: RecordFormat = FASTQ,
    marker: str = SEQUENCE_MARKER,
    separator: str = PATH_SEPARATOR,
) -> DataFrame:
    """Load archive members as a typed table, keeping the most complete copy of each path.

    If ``staging`` is set, the rows are written there and read back. Otherwise they are cached,
    and the caller may ``unpersist`` them.
    """
    files = deduplicate_members(read_members(spark, source, marker, separator))
    if staging:
        return _parse_and_store(files, record_format, staging)
    rows, report = parse_with_report(split_records(files, record_format), record_format)
    log.info("cached %d rows", rows.persist().count())
    report.log()
    return rows


def pack_and_ingest(
    spark: SparkSession,
    source: FileSource,
    output: str,
    record_format: RecordFormat = FASTQ,
    n_parts: int | None = None,
) -> tuple[DataFrame, ValidationResult]:
    """Pack small files into an archive, load it, and split the rows into valid and invalid tables.

    Returns the members of ``output/archive`` and the two tables under ``output/rows``.
    """
    filesystem.require_paths_absent(spark, output)
    # Paths in this archive are already unique, so parsing needs no deduplication shuffle.
    packed = pack_files(spark, source, f"{output}/archive", n_parts)
    rows, report = parse_with_report(
        split_records(packed, record_format), record_format
    )
    validation_result = store_by_validity(
        rows, record_format.table_type, f"{output}/rows"
    )
    report.log()
    return packed, validation_result
