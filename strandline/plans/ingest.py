"""Queries that ingest FASTQ, FASTA and GenBank files, or export reads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, md5

from strandline.functions.paths import extension
from strandline.functions.quality import score_sum, format_scores
from strandline.jobs import ingest
from strandline.jobs.exports import export_fastq
from strandline.operators.pairing import extract_sample_path
from strandline.operators.staging import fill_missing_file_metrics
from strandline.plans.reports import (
    SEQUENCE_COLUMNS,
    compute_checksums,
    flat_mate_columns,
    flatten_reads,
    compute_read_totals,
)
from strandline.sources.archives import (
    SEQUENCE_MARKER,
    build_member_index,
    format_member,
    part_file_glob,
    read_members,
)
from strandline.sources.dataset import read_archives, read_table
from strandline.sources.fastq import fastq_format
from strandline.sources.genbank import GENBANK_CONTIGS, GENBANK_EXTENSIONS
from strandline.tables import RECORD_KEY
from strandline.workspace import new_scratch_path


def fastq_small_files_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all small FASTQ files into a read table, recording the lineage of each read.

    Returns one row per read. ``record_id`` is the read's position in its file, so a bad read can be
    traced to its source. Input paths are deduplicated, and the malformed record count is logged.
    """
    files = read_table(spark, data_dir, "fastq_files")
    return flatten_reads(
        ingest.ingest_files(spark, files, new_scratch_path(spark, "reads"))
    )


def fastq_literal_split_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the small FASTQ files by splitting on LF + '@', to reproduce tables built that way.

    Returns one row per read, with the ids that this split produces. Reads whose quality line starts
    with '@' or ends in CR are lost, so use this only for comparisons.
    """
    files = read_table(spark, data_dir, "fastq_files")
    record_format = fastq_format(literal_split=True)
    return flatten_reads(
        ingest.ingest_files(
            spark, files, new_scratch_path(spark, "reads"), record_format
        )
    )


def fastq_quality_offset_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest FASTQ files with mixed quality encodings, detecting Phred offset 33 or 64 per file.

    Returns one row per read with its file's offset and its decoded scores, which are comparable
    across files.
    """
    files = read_table(spark, data_dir, "fastq_files")
    record_format = fastq_format("detect", keep_offset=True)
    reads = ingest.ingest_files(
        spark, files, new_scratch_path(spark, "reads"), record_format
    )
    scores = format_scores(col("quality_scores")).alias("scores")
    return reads.select(*RECORD_KEY, "seq_id", "quality_offset", scores)


def fastq_malformed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed FASTQ records so they can be reported to the data provider.

    Returns one row per record with its position, rejection reason, line count and a short excerpt.
    """
    files = read_table(spark, data_dir, "fastq_files")
    return ingest.quarantine_malformed(
        spark, files, new_scratch_path(spark, "quarantine")
    )


def _ingest_paired_tables(spark: SparkSession, data_dir: str) -> ingest.PairedTables:
    files = read_table(spark, data_dir, "fastq_files")
    return ingest.ingest_pairs(spark, files, new_scratch_path(spark, "paired"))


def fastq_paired_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each sample's ``_R1`` and ``_R2`` files into a read-pair table.

    Returns one row per pair, with the first mate's lineage. Mates are matched by id, so the two
    files need not be in the same order. Orphan reads are stored separately.
    """
    return _ingest_paired_tables(spark, data_dir).pairs.select(
        *RECORD_KEY,
        extract_sample_path(col("file_path")).alias("sample_path"),
        col("seq_id").alias("pair_id"),
        *flat_mate_columns(),
    )


def fastq_orphan_mates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orphan reads in paired-end files to detect incomplete deliveries.

    Returns one row per orphan. ``reason`` distinguishes a missing mate file, a missing mate, and an
    id that occurs more often in one file than in the other.
    """
    return _ingest_paired_tables(spark, data_dir).orphan_reasons


def small_files_archive_write(
    spark: SparkSession, data_dir: str, n_parts: int = 8
) -> DataFrame:
    """Pack the small FASTQ files into a few large, splittable archives for downstream jobs.

    Returns one row per member read back from the archives, with its size and MD5 checksum for
    integrity verification.
    """
    files = read_table(spark, data_dir, "fastq_files")
    return compute_checksums(
        ingest.pack_files(spark, files, new_scratch_path(spark, "archive"), n_parts)
    )


def fastq_archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all FASTQ archives into a staged read table.

    Returns one row per read, with the archive member's path as lineage. Members are deduplicated by
    path, keeping the most complete copy.
    """
    archives = read_archives(spark, data_dir, "fastq")
    return flatten_reads(
        ingest.ingest_archives(spark, archives, new_scratch_path(spark, "reads"))
    )


def fastq_archive_malformed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the malformed records in archived FASTQ files.

    Returns one row per malformed record in each member's most complete copy, with its position,
    rejection reason, line count and a short excerpt.
    """
    archives = read_archives(spark, data_dir, "fastq")
    return ingest.quarantine_archived(
        spark, archives, new_scratch_path(spark, "quarantine")
    )


def fastq_archive_custom_marker(
    spark: SparkSession,
    data_dir: str,
    marker: str = "\n##[member|v2]*",
    separator: str = "\t",
) -> DataFrame:
    """Pack the small FASTQ files with a custom marker and path separator, then ingest them.

    Returns one row per member read back from the archive, with the MD5 checksum of its full text
    and its read totals.
    """
    files = read_table(spark, data_dir, "fastq_files")
    archive_path = new_scratch_path(spark, "archive")
    archive_options = {"marker": marker, "separator": separator}
    members = ingest.pack_files(spark, files, archive_path, **archive_options)
    staging_path = new_scratch_path(spark, "reads")
    totals = compute_read_totals(
        ingest.ingest_archives(
            spark, part_file_glob(archive_path), staging_path, **archive_options
        )
    )
    member_md5 = md5(concat(format_member(**archive_options), lit("\n"))).alias(
        "member_md5"
    )
    return (
        members.select("file_path", member_md5)
        .join(totals, "file_path", "left")
        .fillna(0)
    )


def archive_member_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the members of the FASTQ archives to find duplicate paths.

    Returns one row per path with its counts of copies, distinct contents and archives, and the size
    of the copy that ingestion keeps.
    """
    archives = read_archives(spark, data_dir, "fastq")
    return build_member_index(read_members(spark, archives, SEQUENCE_MARKER))


def fastq_pack_load_validate_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack, ingest and validate the small FASTQ files, and write a clean read table.

    Returns one row per packed file, with metrics computed from the stored tables of valid and
    invalid reads.
    """
    files = read_table(spark, data_dir, "fastq_files")
    packed_files, reads = ingest.pack_and_ingest(
        spark, files, new_scratch_path(spark, "delivery")
    )
    valid_totals = reads.valid.groupBy("file_path").agg(
        count("*").alias("n_valid"),
        F.sum("length").alias("valid_bases"),
        F.sum(score_sum("quality_scores")).alias("valid_score_sum"),
    )
    invalid_counts = reads.invalid.groupBy("file_path").agg(
        count("*").alias("n_invalid")
    )
    metrics = fill_missing_file_metrics(
        packed_files, valid_totals.join(invalid_counts, "file_path", "full")
    )
    return metrics.select(
        "file_path", "n_valid", "n_invalid", "valid_bases", "valid_score_sum"
    )


def fasta_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the FASTA genome files into a contig table and a protein table.

    Returns one row per record, with wrapped sequence lines concatenated. The file extension
    determines ``table_type``.
    """
    files = read_table(spark, data_dir, "genome_files")
    contigs, proteins = (
        df.select(*RECORD_KEY, lit(type_name).alias("table_type"), *SEQUENCE_COLUMNS)
        for type_name, df in zip(
            ("contig", "protein"),
            ingest.ingest_fasta(spark, files, new_scratch_path(spark, "fasta")),
        )
    )
    return contigs.unionByName(proteins)


def genbank_contigs_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the DNA sequences of the GenBank genomes into a contig table.

    Returns one row per record that has a name and a complete sequence. This also demonstrates how
    to support a custom format by passing a ``RecordFormat`` to the standard loader.
    """
    files = read_table(spark, data_dir, "genome_files")
    genbank_files = files.where(extension(col("file_path")).isin(*GENBANK_EXTENSIONS))
    contigs = ingest.ingest_files(
        spark, genbank_files, new_scratch_path(spark, "contigs"), GENBANK_CONTIGS
    )
    return contigs.select(*RECORD_KEY, *SEQUENCE_COLUMNS)


def reads_fastq_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the valid reads as FASTQ files for other tools.

    Returns one row per exported read with its lineage and four-line FASTQ record. Reads that would
    not round-trip unchanged are skipped, and their count is logged.
    """
    reads = read_table(spark, data_dir, "seq_reads")
    return export_fastq(
        reads, new_scratch_path(spark, "fastq"), new_scratch_path(spark, "fastq-index")
    )
