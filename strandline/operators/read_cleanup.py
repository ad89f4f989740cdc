"""Preparation of reads for assembly: trimming, duplicate marking, merging and subsampling.

All operators use only the valid rows of their input table, deduplicated by record key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    instr,
    lit,
    reverse,
    sha2,
    struct,
    substring,
    unhex,
    upper,
    when,
    xxhash64,
)

from strandline.functions.columns import expand_struct_once
from strandline.functions.letters import reverse_complement
from strandline.functions.overlaps import merge_overlap
from strandline.functions.quality import quality_trim_span, score_sum
from strandline.operators.sieve import apply_bloom_filter
from strandline.operators.skew import top_n_per_group, with_group_aggregates
from strandline.operators.validation import select_valid_records
from strandline.tables import READ_PAIRS, READS, RECORD_KEY, TRIMMED_READS
from strandline.workspace import materialize, release


def trim_reads(
    reads: DataFrame, adapter: str, min_score: int = 20, min_length: int = 30
) -> DataFrame:
    """Clip each read at the adapter, then trim low-quality bases from both ends.

    Reads shorter than ``min_length`` after trimming are dropped. The result has the
    ``TRIMMED_READS`` schema. A null quality score is treated as 0.
    """
    valid_reads = select_valid_records(reads, READS, *reads.drop(*RECORD_KEY).columns)
    trimmed_reads = trim_mate(valid_reads, adapter, min_score).where(
        F.col("length") >= min_length
    )
    return TRIMMED_READS.project(trimmed_reads)


def trim_mate(
    df: DataFrame,
    adapter: str,
    min_score: int,
    suffix: str = "",
    only: Column | None = None,
) -> DataFrame:
    """Trim the mate whose column names end in ``suffix``. The read must already be validated.

    If the condition ``only`` is given, only matching rows are trimmed. Adds ``had_adapter`` and
    ``trim_start``, which describe the most recently trimmed mate.
    """
    sequence = F.col(f"sequence{suffix}")
    scores = F.col(f"quality_scores{suffix}")
    adapter_pos = instr(upper(sequence), adapter.upper())
    insert_scores = when(
        adapter_pos > 0, F.slice(scores, 1, adapter_pos - 1)
    ).otherwise(scores)
    start = (F.col("trim_start") + 1).cast("int")
    length = F.col("trim_size").cast("int")
    trimmed_cols = {
        f"sequence{suffix}": substring(sequence, start, length),
        f"length{suffix}": F.col("trim_size"),
        f"quality_scores{suffix}": F.slice(scores, start, length),
    }
    if only is not None:
        trimmed_cols = {
            name: when(only, col).otherwise(F.col(name))
            for name, col in trimmed_cols.items()
        }
    span = expand_struct_once(quality_trim_span(insert_scores, min_score)).alias(
        "trim_start", "trim_size"
    )
    with_span = df.drop("trim_start").select("*", span)
    return with_span.withColumns({"had_adapter": adapter_pos > 0, **trimmed_cols}).drop(
        "trim_size"
    )


def mark_duplicates(reads: DataFrame) -> DataFrame:
    """Group each file's reads by sequence and flag all but the highest-scoring one as duplicates.

    Only a SHA-256 digest of each sequence is shuffled.
    """
    digests = select_valid_records(
        reads,
        READS,
        unhex(sha2(upper("sequence"), 256)).alias("digest"),
        score_sum("quality_scores").alias("score_sum"),
    )
    with_group_stats = with_group_aggregates(
        materialize(digests, "read-digests"),
        ["file_path", "digest"],
        F.min(struct(-F.col("score_sum"), "record_id")).record_id.alias(
            "best_record_id"
        ),
        count("*").alias("n_copies"),
    )
    is_duplicate = (F.col("record_id") != F.col("best_record_id")).alias("is_duplicate")
    return with_group_stats.select(
        *RECORD_KEY, "best_record_id", "n_copies", is_duplicate
    )


def merge_mates(
    pairs: DataFrame, min_overlap: int = 20, bases_per_mismatch: int = 10
) -> DataFrame:
    """Merge the overlapping mates of each pair into a single fragment; see ``merge_overlap``."""
    mates = select_valid_records(
        pairs,
        READ_PAIRS,
        "sequence",
        "quality_scores",
        "sequence_2",
        "quality_scores_2",
    )
    mate_1 = upper("sequence"), F.col("quality_scores")
    mate_2 = reverse_complement(upper("sequence_2")), reverse("quality_scores_2")
    overlap = merge_overlap(mate_1, mate_2, min_overlap, bases_per_mismatch)
    return mates.select(*RECORD_KEY, overlap.alias("overlap")).select(
        *RECORD_KEY, "overlap.*"
    )


def subsample_pairs(pairs: DataFrame, per_file: int, seed: int = 0) -> DataFrame:
    """Uniformly sample ``per_file`` pairs from each file; ``n_available`` is the file's total.

    The sample consists of the pairs with the smallest hash of seed and record key, so it is
    deterministic regardless of row order, partitioning or task retries. Sampling runs on keys
    only; the sequences and quality scores of the sampled pairs are joined back afterwards.
    """
    valid_keys = materialize(select_valid_records(pairs, READ_PAIRS), "pair-keys")
    hash_order = [xxhash64(lit(seed), *RECORD_KEY), "record_id"]
    totals = valid_keys.groupBy("file_path").agg(count("*").alias("n_available"))
    sampled_keys = top_n_per_group(
        valid_keys, ["file_path"], hash_order, per_file
    ).join(totals, "file_path")
    sampled_keys = materialize(sampled_keys, "drawn-keys")
    key_hash = xxhash64(*RECORD_KEY)
    release(valid_keys)
    candidates = apply_bloom_filter(
        pairs, key_hash, sampled_keys.select(key_hash)
    ).dropDuplicates(list(RECORD_KEY))
    return candidates.join(sampled_keys, list(RECORD_KEY)).select(
        *READ_PAIRS.schema.names, "n_available"
    )
