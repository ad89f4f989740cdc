"""Read error correction: fix miscalled bases using trusted (high-count) k-mers."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    greatest,
    inline,
    instr,
    least,
    lit,
    nullif,
    octet_length,
    overlay,
    replace,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    upper,
    when,
    zeroifnull,
)

from strandline.functions.buffers import find_in_sorted, find_run_offsets
from strandline.functions.columns import expand_struct_once
from strandline.functions.letters import cut
from strandline.functions.windows import Windows, opposite
from strandline.operators.kmer_bins import (
    KMER_LIST_SCHEMA,
    Batches,
    BinPlan,
    pack_kmer_lists,
    unpack_runs,
)
from strandline.operators.kmers import (
    Columns,
    count_binned_kmers,
    extract_binned_runs,
    map_windows,
    plan_bins,
)
from strandline.operators.validation import select_valid_records
from strandline.tables import READS, RECORD_KEY
from strandline.workspace import materialize, assign_unique_ids, stores_result

_CANDIDATE_KEY = ("read", "place", "letter")


@stores_result
def correct_reads(reads: DataFrame, k: int = 21, min_count: int = 3) -> DataFrame:
    """Return each valid read upper-cased and corrected, with ``n_suspect`` and ``n_corrected``.

    A window is trusted if its k-mer occurs at least ``min_count`` times across all reads. A
    position not covered by any trusted window is suspect. Its base is replaced if exactly one
    substitution makes all windows covering it trusted. Each position is evaluated against the
    original read.
    """
    valid_reads = select_valid_records(reads, READS, *reads.drop(*RECORD_KEY).columns)
    reads = assign_unique_ids(
        valid_reads.withColumn("sequence", upper("sequence")), "read"
    )
    sequences = reads.select("read", "sequence")
    bins = plan_bins(sequences, k)
    trusted_kmers = materialize(
        count_binned_kmers(sequences, bins, min_count, as_lists=True), "trusted-kmers"
    )

    # The lookup and the join reuse this single scan and shuffle of the sequences.
    sequences = bins.spread(sequences, "read")
    sorted_runs = sort_array(collect_list(struct("position", "size"))).alias(
        "stretches"
    )
    trusted_runs = bins.spread(
        _find_trusted_windows(sequences, trusted_kmers, bins), "read"
    )
    with_runs = sequences.join(
        trusted_runs.groupBy("read").agg(sorted_runs), "read", "left"
    )
    gaps = expand_struct_once(struct(_coverage_gaps(col("stretches"), k).alias("gaps")))
    suspect_reads = with_runs.select("read", "sequence", gaps).where(size("gaps") > 0)
    suspect_reads = materialize(suspect_reads, "suspects")

    # One window rules out nearly all substitutions, so only the rest are checked in every window.
    candidates = _find_candidate_corrections(suspect_reads, trusted_kmers, bins).join(
        suspect_reads.drop("gaps"), "read"
    )
    candidates = candidates.withColumn("sequence", _substituted_context(k))
    fixes = (
        _find_trusted_windows(
            candidates.withColumn("n_windows", F.length("sequence") - k + 1),
            trusted_kmers,
            bins,
        )
        .groupBy(*_CANDIDATE_KEY, "n_windows")
        .agg(F.sum("size").alias("n_trusted"))
        .where(col("n_trusted") == col("n_windows"))
        .groupBy("read", "place")
        .agg(F.min("letter").alias("letter"), count("*").alias("n_letters"))
        .where(col("n_letters") == 1)
        .groupBy("read")
        .agg(collect_list(struct("place", "letter")).alias("fixes"))
    )
    read_fixes = coalesce("fixes", array())
    corrected_sequence = aggregate(
        read_fixes, "sequence", lambda seq, fix: overlay(seq, fix.letter, fix.place + 1)
    )
    n_suspect = aggregate("gaps", lit(0), lambda acc, gap: acc + gap.end - gap.first)
    suspect_counts = suspect_reads.select(
        "read", n_suspect.cast("bigint").alias("n_suspect")
    )
    return (
        reads.join(suspect_counts.join(fixes, "read", "left"), "read", "left")
        .withColumns(
            {
                "sequence": corrected_sequence,
                "n_corrected": size(read_fixes).cast("bigint"),
            }
        )
        .select(
            *READS.schema.names,
            zeroifnull("n_suspect").alias("n_suspect"),
            "n_corrected",
        )
    )


def _find_trusted_windows(
    sequences: DataFrame, trusted_kmers: DataFrame, bins: BinPlan
) -> DataFrame:
    """Replace ``sequence`` with runs of ``size`` consecutive trusted windows from ``position``."""
    passthrough_schema = sequences.drop("sequence").schema

    def find_trusted_runs(
        lookup_table: pa.RecordBatch, batches: Batches
    ) -> Iterator[pa.RecordBatch]:
        sorted_trusted = np.sort(lookup_table["kmers"].flatten().to_numpy())
        for runs in batches:
            rows, window_offsets, kmers = unpack_runs(runs, bins.k)
            match_idx, _ = find_in_sorted(
                np.minimum(kmers, opposite(kmers, bins.k)), sorted_trusted
            )
            run_offsets = find_run_offsets(
                rows[match_idx], match_idx - np.arange(len(match_idx))
            )
            run_starts = match_idx[run_offsets[:-1]]
            positions = (
                runs["position"].to_numpy()[rows[run_starts]]
                + window_offsets[run_starts]
            )
            run_cols = {
                "position": positions.astype(np.int32),
                "size": np.diff(run_offsets).astype(np.int32),
            }
            passthrough_cols = {
                name: runs[name].take(rows[run_starts])
                for name in passthrough_schema.names
            }
            yield pa.record_batch(passthrough_cols | run_cols)

    column_defs = [
        f"{field.name} {field.dataType.simpleString()}" for field in passthrough_schema
    ]
    schema = ", ".join([*column_defs, "position int", "size int"])
    return bins.look_up(
        trusted_kmers, extract_binned_runs(sequences, bins), find_trusted_runs, schema
    )


def _coverage_gaps(runs: Column, k: int) -> Column:
    """Return the ``first`` and ``end`` of each read interval not covered by the sorted window runs."""
    length = F.length("sequence")
    run_ends = transform(runs, lambda run: run.position + run.size + k - 1)
    gaps = arrays_zip(
        array_prepend(coalesce(run_ends, array()), 0),
        array_append(coalesce(runs.position, array()), length),
    ).cast("array<struct<first: int, end: int>>")
    return F.filter(
        gaps, lambda gap: (gap.first < gap.end) & (octet_length("sequence") >= k)
    )


def _find_candidate_corrections(
    suspect_reads: DataFrame, trusted_kmers: DataFrame, bins: BinPlan
) -> DataFrame:
    """Find each ``letter`` that, substituted at a suspect ``place``, makes one chosen window trusted.

    Gaps are tiled with consecutive windows. A substitution in the second half of a window
    preserves its prefix, so binning by prefix co-locates the window with every trusted k-mer it
    could become. Substitutions in the first half are handled the same way on the reverse
    complement.
    """
    k, half = bins.k, bins.k // 2

    def bin_by_prefix(kmers: np.ndarray) -> Columns:
        return {"kmer": kmers, "bin": bins.of_keys(kmers >> 2 * (k - half))}

    def bin_trusted_strands(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for kmers in (batch["kmers"].flatten().to_numpy() for batch in batches):
            for strand in map(bin_by_prefix, (kmers, opposite(kmers, k))):
                yield pack_kmer_lists(strand["kmer"], strand["bin"])

    def bin_window_strands(scanned_windows: Windows) -> tuple[np.ndarray, Columns]:
        kmers = scanned_windows.kmers(canonical=False)
        strand_flags = {"is_turned": np.repeat([False, True], len(kmers))}
        return (
            np.tile(scanned_windows.rows(), 2),
            bin_by_prefix(np.append(kmers, opposite(kmers, k))) | strand_flags,
        )

    def find_substitutions(
        lookup_table: pa.RecordBatch, batches: Batches
    ) -> Iterator[pa.RecordBatch]:
        sorted_trusted = np.sort(lookup_table["kmers"].flatten().to_numpy())
        for windows in (batch.sort_by("kmer") for batch in batches):
            kmers, first, end = (
                windows[name].to_numpy() for name in ("kmer", "first", "end")
            )
            for offset in range(half, k):
                rows = np.flatnonzero((first <= offset) & (offset < end))
                shift = 2 * (k - 1 - offset)
                variants = kmers[rows, None] & ~(3 << shift) | np.arange(4) << shift
                match_idx, base_codes = np.nonzero(
                    sorted_trusted[np.searchsorted(sorted_trusted[:-1], variants)]
                    == variants
                )
                hits = windows.select(["read", "start", "is_turned"]).take(
                    rows[match_idx]
                )
                hits = hits.append_column(
                    "offset", pa.array(np.full(len(match_idx), offset))
                )
                yield hits.append_column("digit", pa.array(base_codes))

    start = col("start")
    is_reverse = col("is_turned")
    gaps = suspect_reads.select("read", col("sequence").cast("binary"), inline("gaps"))
    windows = (
        gaps.withColumn("first", explode(sequence("first", col("end") - 1, lit(k))))
        .withColumn("start", least("first", F.length("sequence") - k))
        .withColumn("sequence", cut(col("sequence"), start, k))
        .where(~col("sequence").like("%N%N%"))
    )
    # A window with a single N can only become trusted through a substitution at that position.
    unknown_pos = nullif(instr("sequence", "N"), lit(0))
    editable_range = {
        "first": greatest(col("first") - start, unknown_pos - 1),
        "end": least(col("end") - start, unknown_pos, lit(k)),
        "sequence": replace("sequence", lit("N"), lit("A")),
    }
    suffix_range = {
        "first": when(is_reverse, k - least("end", lit(half))).otherwise(
            greatest("first", lit(half))
        ),
        "end": when(is_reverse, k - col("first")).otherwise(col("end")),
    }
    windows = windows.withColumns(editable_range)
    strands = map_windows(
        windows, k, bin_window_strands, "kmer bigint, bin int, is_turned boolean"
    )
    hits = bins.look_up(
        trusted_kmers.select("kmers").mapInArrow(bin_trusted_strands, KMER_LIST_SCHEMA),
        strands.withColumns(suffix_range).where(col("first") < col("end")),
        find_substitutions,
        "read bigint, start int, is_turned boolean, offset bigint, digit bigint",
    )
    offset = col("offset").cast("int")
    base_code = col("digit").cast("int")
    position = start + when(is_reverse, k - 1 - offset).otherwise(offset)
    base = substring(when(is_reverse, "TGCA").otherwise("ACGT"), base_code + 1, 1)
    return hits.select("read", position.alias("place"), base.alias("letter"))


def _substituted_context(k: int) -> Column:
    """Return the substring spanning all windows over ``place``, with ``letter`` substituted there."""
    position = col("place")
    prefix_length = least(position, lit(k - 1))
    prefix = substr("sequence", position - prefix_length + 1, prefix_length)
    return concat(prefix, "letter", substr("sequence", position + 2, lit(k - 1)))
