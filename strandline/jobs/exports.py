"""Export tables as FASTQ, FASTA, GenBank and TSV files for downstream tools."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, rtrim, xxhash64
from pyspark.sql.types import LongType, StringType

from strandline.jobs.validate import ValidationResult, store_by_validity
from strandline.operators.features import (
    build_gene_table,
    build_region_table,
    extract_translations,
)
from strandline.operators.validation import select_valid_records
from strandline.reporting import DropReport, first_matching_reason
from strandline.sources import filesystem
from strandline.sources.archives import (
    REGION_MARKER,
    packing_reject_conditions,
    write_archive,
)
from strandline.sources.fasta import format_fasta_record
from strandline.sources.fastq import format_fastq_record, fastq_write_violations
from strandline.sources.genbank import format_genbank_records, region_path
from strandline.sources.stored import store_table
from strandline.sources.tsv import ROWS_PER_FILE, write_tsv
from strandline.tables import PROTEINS, READS, REGION_KEY, TableType, build_schema
from strandline.workspace import materialize, materialize_with_metrics, release

FASTQ_INDEX = TableType(
    "fastq_index",
    build_schema(
        file_path=StringType(), record_id=LongType(), record_text=StringType()
    ),
)


def export_fastq(reads: DataFrame, output: str, index: str | None = None) -> DataFrame:
    """Write each valid read once to a new folder of FASTQ files.

    Reads that FASTQ cannot represent are skipped and counted in the log. Returns each written
    read's lineage, which FASTQ has no field for, and its ``record_text``. If ``index`` is set, this
    result is also stored at that path; otherwise it is lazy and only computed if used.
    """
    filesystem.require_paths_absent(reads.sparkSession, output, index)
    skip_conditions = fastq_write_violations()
    report = DropReport("skipped reads", skip_conditions)
    export_columns = first_matching_reason(skip_conditions).alias(
        "reason"
    ), format_fastq_record().alias("record_text")
    flagged = select_valid_records(READS.project(reads), READS, *export_columns)
    records = FASTQ_INDEX.project(report.keep_rest(flagged))
    if index:
        records = store_table(records, FASTQ_INDEX, index)
    records.select(rtrim("record_text", lit("\n"))).write.text(output)
    report.log()
    return records


def export_fasta(sequences: DataFrame, output: str) -> None:
    """Write a contig or protein table to a new folder of FASTA files.

    Rows with a null sequence are skipped and counted in the log.
    """
    filesystem.require_paths_absent(sequences.sparkSession, output)
    skip_conditions = {"no_sequence": col("sequence").isNull()}
    report = DropReport("skipped sequences", skip_conditions)
    flagged = sequences.withColumn("reason", first_matching_reason(skip_conditions))
    report.keep_rest(flagged).select(format_fasta_record()).write.text(output)
    report.log()


def export_translations(features: DataFrame, output: str) -> ValidationResult:
    """Store gene translations in ``output/proteins`` and export valid ones to ``output/fasta``."""
    filesystem.require_paths_absent(features.sparkSession, output)
    proteins = store_by_validity(
        extract_translations(features), PROTEINS, f"{output}/proteins"
    )
    # Locus tags are not unique across genomes, so include the file path in each header.
    export_fasta(
        proteins.valid.withColumn("description", col("file_path")), f"{output}/fasta"
    )
    return proteins


def export_genbank(
    features: DataFrame,
    output: str,
    n_parts: int | None = None,
    marker: str = REGION_MARKER,
) -> DataFrame:
    """Write a feature table as packed GenBank records that ``extract_features`` can read back.

    Returns the records as read back; see ``format_genbank_records``. If a record cannot be packed,
    for example because a note contains ``marker``, raises a ``ValueError`` that identifies the
    record and writes nothing.
    """
    filesystem.require_paths_absent(features.sparkSession, output)
    reject_message = concat(
        "file_path", lit(": "), first_matching_reason(packing_reject_conditions(marker))
    )
    records, first_error = materialize_with_metrics(
        format_genbank_records(features).withColumn("file_path", region_path()),
        "records",
        F.min(reject_message),
    )
    try:
        if first_error:
            raise ValueError(f"cannot pack the record of {first_error}")
        written = write_archive(
            records.select("file_path", "body"), output, marker, n_parts
        )
        digest = xxhash64("body").alias("digest")
        index = materialize(
            records.select("file_path", digest, *REGION_KEY, "n_features"), "index"
        )
    finally:
        release(records)
    joined = written.select("*", digest).join(index, ["file_path", "digest"])
    return joined.dropDuplicates(index.columns).select(
        *REGION_KEY, "n_features", "body"
    )


def export_regions(
    features: DataFrame, output: str, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Write one row per gene-cluster region to new TSV files, and return the rows as read back."""
    return write_tsv(build_region_table(features), output, rows_per_file)


def export_genes(
    features: DataFrame, output: str, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Write one row per coding gene to new TSV files, and return the rows as read back."""
    return write_tsv(build_gene_table(features), output, rows_per_file)
