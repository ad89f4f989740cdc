"""Clean a delivery of very large paired-end FASTQ files, accounting for every read."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    lit,
    sha2,
    struct,
    upper,
    when,
    zeroifnull,
)

from strandline.functions.quality import score_sum
from strandline.jobs.ingest import store_quarantine
from strandline.operators import pairing
from strandline.operators.read_cleanup import trim_mate
from strandline.operators.skew import with_group_aggregates
from strandline.sources import filesystem
from strandline.sources.fastq import fastq_format
from strandline.sources.files import FileSource
from strandline.sources.large_files import LargeFiles, create_large_file_reader
from strandline.sources.records import quarantine_columns
from strandline.sources.stored import store_table
from strandline.tables import MALFORMED_RECORDS, READ_PAIRS, READS, RECORD_KEY
from strandline.workspace import run_concurrently, materialize, temporary_tables

_PAIR_STATUSES = ("orphans", "invalid", "short", "single", "duplicate", "clean")
_MATE_COLUMNS = ("sequence", "length", "quality_scores")


class DeliveryTables(NamedTuple):
    """The tables written by ``clean_pairs``, each to a folder named after its field.

    ``account`` has one summary row per ``sample_path`` with a well-formed read: the orphan count,
    the pair count for each status, and the total bases and quality score of the clean pairs.
    """

    clean: DataFrame
    singles: DataFrame
    invalid: DataFrame
    orphans: DataFrame
    malformed: DataFrame
    account: DataFrame


def clean_pairs(
    spark: SparkSession,
    source: FileSource,
    output: str,
    adapter: str,
    min_score: int = 20,
    min_length: int = 30,
) -> DeliveryTables:
    """Pair, validate, trim and deduplicate very large mate files into tables under a new folder.

    The quality offset is detected per file. A valid pair is *short* if neither mate has at least
    ``min_length`` bases after trimming, and *single* if only one does. The remaining pairs are
    deduplicated per sample on their untrimmed sequences: the pair with the highest trimmed score
    sum is *clean* and the rest are duplicates.
    """
    files = create_large_file_reader(spark, source).where(
        pairing.is_mate_file(col("file_path"))
    )
    filesystem.require_paths_absent(spark, output)
    status = col("fate")

    def store_summary(summary: DataFrame) -> DataFrame:
        summary.write.parquet(f"{output}/account")
        path = filesystem.literal_pattern(f"{output}/account")
        return spark.read.schema(summary.schema).parquet(path)

    with temporary_tables():
        records = materialize(_parse_with_errors(files), "records")
        is_well_formed = col("reason").isNull()
        matches = pairing.match_mates(READS.project(records.where(is_well_formed)))
        classified = _mark_duplicates(
            _trim_pairs(matches, adapter, min_score, min_length)
        )
        is_first_mate_kept = col("length") >= min_length
        kept_mate_columns = {
            name: when(is_first_mate_kept, col(name)).otherwise(col(f"{name}_2"))
            for name in _MATE_COLUMNS
        }
        tables = {
            "clean": (READ_PAIRS, classified.where(status == "clean")),
            "singles": (
                READS,
                classified.where(status == "single").withColumns(kept_mate_columns),
            ),
            "invalid": (READ_PAIRS, classified.where(status == "invalid")),
            "orphans": (READS, classified.where(status == "orphans")),
        }
        writes = [
            partial(
                store_table, table_type.project(rows), table_type, f"{output}/{name}"
            )
            for name, (table_type, rows) in tables.items()
        ]
        malformed = MALFORMED_RECORDS.project(records.where(~is_well_formed))
        writes.append(
            partial(
                store_quarantine, malformed, MALFORMED_RECORDS, f"{output}/malformed"
            )
        )
        return DeliveryTables(
            *run_concurrently(
                spark, [*writes, partial(store_summary, _summarize_samples(classified))]
            )
        )


def _parse_with_errors(files: LargeFiles) -> DataFrame:
    fastq = fastq_format("detect")
    is_well_formed = col("reason").isNull()
    parsed = files.records(fastq).withColumns(
        dict(fastq.parse(when(is_well_formed, fastq.record)))
    )
    error_details = when(~is_well_formed, struct(*quarantine_columns(fastq))).alias(
        "complaint"
    )
    return parsed.select(*READS.schema.names, error_details).select(
        *READS.schema.names, "complaint.*"
    )


def _trim_pairs(
    matches: DataFrame, adapter: str, min_score: int, min_length: int
) -> DataFrame:
    """Trim the valid pairs and assign every match a preliminary status in the ``fate`` column."""
    is_usable = col("is_usable")
    dedup_key = upper(concat_ws(" ", "sequence", "sequence_2"))
    pairs = pairing.with_sample(matches).withColumns(
        {
            "is_usable": col("is_pair") & READ_PAIRS.is_valid(),
            "digest": sha2(dedup_key, 256),
        }
    )
    for mate_suffix in ("", "_2"):
        pairs = trim_mate(pairs, adapter, min_score, mate_suffix, only=is_usable)
    n_kept = sum(
        (col(name) >= min_length).cast("int") for name in ("length", "length_2")
    )
    status = (
        when(is_usable, lit(["short", "single", "clean"])[n_kept])
        .when(col("is_pair"), "invalid")
        .otherwise("orphans")
    )
    total_score = score_sum("quality_scores") + score_sum("quality_scores_2")
    extra_columns = (
        "sample_path",
        "digest",
        status.alias("fate"),
        total_score.alias("score_sum"),
    )
    return materialize(
        pairs.select(*READ_PAIRS.schema.names, *extra_columns), "trimmed-pairs"
    )


def _mark_duplicates(pairs: DataFrame) -> DataFrame:
    """Mark all but the highest-scoring clean pair per sample and digest as duplicates."""
    group_keys = ["sample_path", "digest"]
    sort_key = struct(-col("score_sum"), *RECORD_KEY)
    is_candidate = col("fate") == "clean"
    candidates = pairs.where(is_candidate).select(*group_keys, *RECORD_KEY, "score_sum")
    ranked = with_group_aggregates(
        candidates, group_keys, F.min(sort_key).alias("best")
    )
    duplicates = materialize(
        ranked.where(sort_key != col("best")).select(*RECORD_KEY), "duplicates"
    )
    marked = (
        pairs.where(is_candidate)
        .drop("fate")
        .join(duplicates.withColumn("fate", lit("duplicate")), list(RECORD_KEY), "left")
        .fillna({"fate": "clean"})
    )
    return pairs.where(~is_candidate).unionByName(marked)


def _summarize_samples(classified: DataFrame) -> DataFrame:
    def sum_if_clean(value: Column) -> Column:
        return zeroifnull(F.sum(when(col("fate") == "clean", value)))

    return classified.groupBy("sample_path").agg(
        *(
            count_if(col("fate") == status).alias(f"n_{status}")
            for status in _PAIR_STATUSES
        ),
        sum_if_clean(col("length") + col("length_2")).alias("clean_bases"),
        sum_if_clean(col("score_sum")).alias("clean_score_sum"),
    )
