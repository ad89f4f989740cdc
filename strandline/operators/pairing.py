"""Pairing of the reads in a sample's ``_R1`` and ``_R2`` files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    count,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    when,
)

from strandline.operators.copies import split_by_key_uniqueness
from strandline.operators.skew import with_row_number, salted_join
from strandline.tables import READ_PAIRS, READS, RECORD_KEY
from strandline.workspace import materialize

_MATE_FILE_PATTERN = r"(?s)\A(.*)_R([12])\.(?:fastq|fq)\z"
_PAIR_KEY = ("sample_path", "pair_id")


def is_mate_file(path: Column) -> Column:
    """Return whether a path ends in ``_R1`` or ``_R2`` followed by ``.fastq`` or ``.fq``."""
    return path.rlike(_MATE_FILE_PATTERN)


def extract_sample_path(path: Column) -> Column:
    """Return a mate file's path without the mate suffix and file extension."""
    return regexp_extract(path, _MATE_FILE_PATTERN, 1)


def with_sample(df: DataFrame) -> DataFrame:
    """Add ``sample_path`` and ``mate`` (1 or 2) to rows from mate files."""
    path = col("file_path")
    mate = regexp_extract(path, _MATE_FILE_PATTERN, 2).try_cast("int")
    return df.withColumns({"sample_path": extract_sample_path(path), "mate": mate})


def _with_pair_id(reads: DataFrame) -> DataFrame:
    return with_sample(reads).withColumn(
        "pair_id", regexp_replace("seq_id", r"/[12]\z", "")
    )


def match_mates(reads: DataFrame) -> DataFrame:
    """Pair the reads from mate files, returning the paired-read schema plus ``is_pair``.

    Mates are matched on id, ignoring a trailing ``/1`` or ``/2``, regardless of their order in the
    files. For a duplicate id, the n-th R1 read pairs with the n-th R2 read. A pair takes the shared
    id and the first mate's lineage; an unpaired read is unchanged, with null second-mate columns.

    Only duplicate ids are sorted to compute n, so ``reads`` should be cheap to rescan. The reads
    are shuffled once, by sample, id and n, which avoids skew even for a very frequent id.
    """
    keyed_reads = _with_pair_id(READS.check(reads))
    mate_key = [*_PAIR_KEY, "mate"]
    _, duplicate_ids = split_by_key_uniqueness(
        keyed_reads.select(*mate_key, *RECORD_KEY), mate_key
    )
    later_occurrences = with_row_number(
        duplicate_ids.distinct(), mate_key, RECORD_KEY, "turn"
    ).where(col("turn") > 1)
    later_occurrences = materialize(
        later_occurrences.select(*RECORD_KEY, "turn"), "later-turns"
    )
    numbered_reads = keyed_reads.join(
        later_occurrences, list(RECORD_KEY), "left"
    ).repartition(*_PAIR_KEY, "turn")
    mate = col("mate")
    read = struct(*READS.schema.names)
    read_1, read_2 = (any_value(when(mate == n, read), True) for n in (1, 2))
    is_pair = col("is_pair")
    mate_2_cols = {
        f"{name}_2": when(is_pair, col("second")[name]) for name in READS.schema.names
    }
    return (
        numbered_reads.groupBy(*_PAIR_KEY, "turn")
        .agg(
            coalesce(read_1, read_2).alias("first"),
            read_2.alias("second"),
            (F.min(mate) < F.max(mate)).alias("is_pair"),
        )
        .select("*", "first.*")
        .withColumns(
            {"seq_id": coalesce(when(is_pair, col("pair_id")), "seq_id"), **mate_2_cols}
        )
        .select(*READ_PAIRS.schema.names, is_pair)
    )


def with_occurrence(pairs: DataFrame) -> DataFrame:
    """Add ``sample_path`` and ``occurrence``, the pair's 1-based row number per sample and id."""
    return with_row_number(
        with_sample(pairs), ["sample_path", "seq_id"], RECORD_KEY, "occurrence"
    )


def orphan_reasons(
    orphans: DataFrame, pairs: DataFrame, listed_files: DataFrame
) -> DataFrame:
    """Return why each orphan read is unpaired, given the paths of all mate files, even empty ones.

    ``no_mate_file``: the sample has no file for the other mate. ``no_mate``: that file has no read
    with this id. ``surplus``: that file has fewer reads with this id.
    """
    mate_file_status = (
        with_sample(listed_files.select("file_path"))
        .groupBy("sample_path")
        .agg((F.min("mate") < F.max("mate")).alias("both_listed"))
    )
    paired_ids = pairs.select(
        extract_sample_path(col("file_path")), "seq_id", lit(True)
    ).distinct()
    reason = (
        when(col("has_pair"), "surplus")
        .when(col("both_listed"), "no_mate")
        .otherwise("no_mate_file")
    )
    keyed_orphans = _with_pair_id(orphans.select(*RECORD_KEY, "seq_id"))
    return (
        salted_join(keyed_orphans, mate_file_status, ["sample_path"])
        .join(paired_ids.toDF(*_PAIR_KEY, "has_pair"), list(_PAIR_KEY), "left")
        .select(*RECORD_KEY, *_PAIR_KEY, "mate", reason.alias("reason"))
    )


def summarize_pairing_progress(reads: DataFrame, pairs: DataFrame) -> DataFrame:
    """Count the pairs, paired bases and unpaired reads per mate for each sample with reads."""
    read_counts = (
        with_sample(reads.groupBy("file_path").count())
        .groupBy("sample_path")
        .agg(
            *(
                F.sum(when(col("mate") == n, col("count"))).alias(f"n_{n}")
                for n in (1, 2)
            )
        )
    )
    pair_counts = pairs.groupBy(
        extract_sample_path(col("file_path")).alias("sample_path")
    ).agg(
        count("*").alias("n_pairs"),
        F.sum(col("length") + col("length_2")).alias("paired_bases"),
    )
    unpaired_cols = [
        (col(f"n_{n}") - col("n_pairs")).alias(f"n_waiting_{n}") for n in (1, 2)
    ]
    totals = read_counts.join(pair_counts, "sample_path", "left").fillna(0)
    return totals.select("sample_path", "n_pairs", "paired_bases", *unpaired_cols)
