"""Flat views of typed tables, with array and map columns serialised as strings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, md5, octet_length

from strandline.functions.genbank import format_qualifiers
from strandline.functions.quality import score_sum, format_scores
from strandline.sources.genbank import FEATURE_KEY
from strandline.tables import RECORD_KEY

SEQUENCE_COLUMNS = ("seq_id", "description", "sequence", "length")


def flatten_reads(reads: DataFrame, *extra_cols: Column) -> DataFrame:
    """Flatten a read table, formatting its quality scores as a comma-separated ``scores`` column."""
    scores = format_scores(col("quality_scores")).alias("scores")
    return reads.select(*RECORD_KEY, *SEQUENCE_COLUMNS, scores, *extra_cols)


def flat_mate_columns() -> list[Column | str]:
    """Return columns for the first mate's description and each mate's sequence, length and scores."""
    scores_1, scores_2 = (
        format_scores(col(f"quality_{name}")).alias(name)
        for name in ("scores", "scores_2")
    )
    return [
        "description",
        "sequence",
        "length",
        scores_1,
        "sequence_2",
        "length_2",
        scores_2,
    ]


def compute_read_totals(reads: DataFrame) -> DataFrame:
    """Compute the read count, base count and quality score sum for each file in a read table."""
    return reads.groupBy("file_path").agg(
        count("*").alias("n_reads"),
        F.sum("length").alias("n_bases"),
        F.sum(score_sum("quality_scores")).alias("score_sum"),
    )


def flatten_features(features: DataFrame) -> DataFrame:
    """Flatten an indexed feature table, formatting its ``qualifiers`` as ``name=value`` lines."""
    qualifiers = format_qualifiers(col("feature_qualifiers")).alias("qualifiers")
    return features.select(
        *FEATURE_KEY, "feature_type", "feature_start", "feature_end", qualifiers
    )


def compute_checksums(files: DataFrame) -> DataFrame:
    """Compute the size in bytes and MD5 checksum of each file in a file table."""
    n_bytes = octet_length("body").cast("bigint")
    return files.select(
        "file_path", n_bytes.alias("n_bytes"), md5("body").alias("body_md5")
    )
