"""Validation queries for the sequence tables."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from strandline.functions.quality import score_totals
from strandline.jobs.validate import store_by_validity
from strandline.operators import validation
from strandline.plans.reports import flatten_reads
from strandline.sources.dataset import read_table
from strandline.tables import (
    CONTIGS,
    DNA_LETTERS,
    PROTEIN_LETTERS,
    PROTEINS,
    READ_PAIRS,
    READS,
    SEQUENCE_TYPES,
    TableType,
    sequence_type,
)
from strandline.workspace import new_scratch_path

# The four bases plus the IUPAC ambiguity codes.
IUPAC_LETTERS = "ACGTRYKMSWBDHVN"


def reads_keep_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reads that pass validation.

    A valid read contains only A, C, G, T and N, matches its declared length, and has one quality
    score per base.
    """
    return flatten_reads(
        validation.filter_valid(read_table(spark, data_dir, "seq_reads"), READS)
    )


def reads_keep_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reads that ``reads_keep_valid`` rejects, for inspection.

    The ``reason`` column holds the first validation rule that each read fails.
    """
    invalid_df = validation.filter_invalid(
        read_table(spark, data_dir, "seq_reads"), READS
    )
    return flatten_reads(invalid_df, READS.first_failure().alias("reason"))


def reads_qc_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize read validation results by source file.

    Returns one row per file with valid and invalid row counts and a failure count for each rule.
    """
    return validation.count_failures_by_file(
        read_table(spark, data_dir, "seq_reads"), READS
    )


def sequence_tables_count_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid and invalid rows of the read, pair, contig and protein tables.

    Returns one row per table, as a quick health check of a dataset.
    """

    def count_rows(table_type: TableType) -> DataFrame:
        totals = validation.count_valid(
            read_table(spark, data_dir, table_type.name), table_type
        )
        return totals.select(lit(table_type.name).alias("table_name"), "*")

    return reduce(DataFrame.unionByName, map(count_rows, SEQUENCE_TYPES))


def reads_custom_type_validate(
    spark: SparkSession, data_dir: str, min_mean: int = 25
) -> DataFrame:
    """Validate reads against a custom table type: IUPAC alphabet and a minimum mean quality.

    The standard null, length and score rules still apply. Returns one row per file with valid and
    invalid row counts.
    """

    def meets_min_quality() -> Column:
        totals = score_totals("quality_scores")
        length = col("length")
        return when(totals.n_scores == length, totals.score_sum >= min_mean * length)

    alphabet = IUPAC_LETTERS + IUPAC_LETTERS.lower()
    read_type = sequence_type(
        "good_reads", READS.schema, alphabet, {"quality": meets_min_quality}
    )
    return validation.count_valid(
        read_table(spark, data_dir, "seq_reads"), read_type, "file_path"
    )


def _split_and_store(
    spark: SparkSession, data_dir: str, table_type: TableType
) -> DataFrame:
    df = read_table(spark, data_dir, table_type.name)
    return store_by_validity(
        df, table_type, new_scratch_path(spark, table_type.name)
    ).all_rows()


def read_pairs_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and invalid read pairs to separate tables.

    Returns one row per pair with the validity of each mate, so that a valid mate can be recovered.
    """
    return validation.validate_mates(_split_and_store(spark, data_dir, READ_PAIRS))


def proteins_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and invalid proteins to separate tables.

    Returns one row per protein with its validation result, the position of its first invalid
    character and whether its declared length is correct.
    """
    proteins = _split_and_store(spark, data_dir, PROTEINS)
    return validation.validate_sequences(proteins, PROTEINS, PROTEIN_LETTERS)


def contigs_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and invalid contigs to separate tables.

    Returns one row per contig with its validation result, the position of its first invalid
    character and whether its declared length is correct.
    """
    contigs = _split_and_store(spark, data_dir, CONTIGS)
    return validation.validate_sequences(contigs, CONTIGS, DNA_LETTERS)
