"""k-mer runs, anchors, counts and sketches for tables with a ``sequence`` column.

k-mers are packed into integers as described in ``functions.windows``. Long sequences are first
split into overlapping tiles, so task memory does not depend on contig length.
"""

import itertools
from collections.abc import Callable, Iterable, Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_size,
    col,
    collect_list,
    conv,
    count,
    flatten,
    get,
    lit,
    lpad,
    octet_length,
    posexplode,
    translate,
    when,
)
from pyspark.sql.types import StructType

from strandline.functions.buffers import (
    groupby_batches,
    coalesce_batches,
    find_run_offsets,
    count_unique_values,
)
from strandline.functions.letters import extract_subsequences
from strandline.functions.windows import MAX_K, Windows, opposite, scan_windows, hash64
from strandline.operators.kmer_bins import (
    KMER_LIST_SCHEMA,
    RUN_SCHEMA,
    Batches,
    BinPlan,
    bin_minimizers,
    pack_kmer_lists,
    pack_runs,
    unpack_runs,
)
from strandline.operators.layout import get_parallelism, fan_out

TILE_LENGTH = 1 << 18
KMERS_PER_PORTION = 1 << 20

_SAMPLE_TILE_LENGTH = 1 << 9
_SAMPLE_TILES_PER_CHUNK = 1 << 13

Columns = dict[str, np.ndarray | pa.Array]


def decode_kmer(kmer: Column, k: int) -> Column:
    """Decode a packed k-mer into a string of bases."""
    return translate(lpad(conv(kmer.cast("string"), 10, 4), k, "0"), "0123", "ACGT")


def split_into_tiles(
    sequences: DataFrame, step: int | Column, overlap: int | Column
) -> DataFrame:
    """Split each ``sequence`` into tiles that start every ``step`` bases and share ``overlap``.

    ``tile_start`` is the tile's offset in the original sequence.
    """
    sequence = col("sequence")
    last_start = octet_length(sequence) - overlap - 1
    subsequences = extract_subsequences(
        sequence, F.sequence(lit(0), last_start, lit(step)), step + overlap
    )
    tiles = when(last_start >= step, subsequences).otherwise(array(sequence))
    tiled = sequences.select(
        *sequences.drop("sequence").columns,
        posexplode(tiles).alias("tile_start", "sequence"),
    )
    return tiled.withColumn("tile_start", col("tile_start").cast("bigint") * step)


def validate_k(k: int) -> None:
    """Raise ``ValueError`` unless ``k`` is positive and a k-mer fits in a single integer."""
    if not 1 <= k <= MAX_K:
        raise ValueError(f"k must lie between 1 and {MAX_K}, not {k}")


def split_into_kmer_tiles(sequences: DataFrame, k: int) -> DataFrame:
    """Split sequences into bounded-length tiles, with each k-mer occurrence in exactly one tile."""
    validate_k(k)
    return split_into_tiles(sequences, TILE_LENGTH, k - 1).drop("tile_start")


def iter_kmers(batches: Iterable[pa.RecordBatch], k: int) -> Iterator[np.ndarray]:
    """Yield the canonical k-mers at all positions, a few rows at a time. Runs on executors."""
    return (
        windows.kmers()
        for batch in batches
        for windows in scan_windows(batch["sequence"], k)
    )


def extract_kmer_runs(sequences: DataFrame, k: int) -> DataFrame:
    """Replace ``sequence`` with arrays of its distinct canonical ``kmers``, one per ``minimizer``.

    Two sequences can only share a k-mer in runs with the same minimizer, so joins can use runs
    instead of individual k-mers, with about a sixth of the rows. The other columns must uniquely
    identify the sequence.
    """

    def build_runs(windows: Windows) -> tuple[np.ndarray, Columns]:
        windows = windows.once_per_row()
        row_indices = windows.rows()
        minimizers = windows.minimizers()
        offsets = find_run_offsets(row_indices, minimizers)
        kmers = pa.ListArray.from_arrays(offsets, windows.kmers())
        return row_indices[offsets[:-1]], {
            "minimizer": minimizers[offsets[:-1]],
            "kmers": kmers,
        }

    columns = "minimizer bigint, kmers array<bigint>"
    tile_runs = map_windows(split_into_kmer_tiles(sequences, k), k, build_runs, columns)
    merged_kmers = array_distinct(flatten(collect_list("kmers"))).alias("kmers")
    return tile_runs.groupBy(*tile_runs.drop("kmers").columns).agg(merged_kmers)


def extract_kmer_anchors(sequences: DataFrame, k: int) -> DataFrame:
    """Replace ``sequence`` with one row per k-mer ``anchor`` and its ``position``.

    About one position in six is an anchor; see ``Windows.anchors``.
    """

    def locate_anchors(windows: Windows) -> tuple[np.ndarray, Columns]:
        anchors = windows.anchors()
        return anchors.rows(), {
            "position": anchors.positions(),
            "anchor": anchors.kmers(canonical=False),
        }

    return map_windows(sequences, k, locate_anchors, "position bigint, anchor bigint")


def map_windows(
    sequences: DataFrame,
    k: int,
    func: Callable[[Windows], tuple[np.ndarray, Columns]],
    columns: str,
) -> DataFrame:
    """Replace ``sequence`` with the ``columns`` that ``func`` returns with input row indices."""
    validate_k(k)
    passthrough_schema = sequences.drop("sequence").schema

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_indices, derived_cols in map(
                func, scan_windows(batch["sequence"], k)
            ):
                passthrough_cols = {
                    name: batch[name].take(row_indices)
                    for name in passthrough_schema.names
                }
                yield pa.record_batch(passthrough_cols | derived_cols)

    schema = StructType([*passthrough_schema, *passthrough_schema.fromDDL(columns)])
    return sequences.mapInArrow(
        lambda batches: coalesce_batches(process_batches(batches)), schema
    )


def plan_bins(sequences: DataFrame, k: int) -> BinPlan:
    """Plan bins from a sample. Sampling only affects balance; equal k-mers always share a bin."""
    validate_k(k)
    bin_size = KMERS_PER_PORTION
    samples_per_bin = min(_SAMPLE_TILES_PER_CHUNK, bin_size)

    def count_minimizers(windows: Windows) -> tuple[np.ndarray, Columns]:
        minimizers, counts = np.unique(bin_minimizers(windows), return_counts=True)
        return np.zeros_like(counts), {"minimizer": minimizers, "n": counts}

    tiled = split_into_tiles(
        sequences.select("sequence"), _SAMPLE_TILE_LENGTH, k - 1
    ).select("sequence")
    sampled_tiles = tiled.sample(samples_per_bin / bin_size, seed=1)
    total = F.sum("n").alias("n")
    counts = map_windows(
        sampled_tiles, k, count_minimizers, "minimizer bigint, n bigint"
    ).groupBy("minimizer")
    # Safe to collect: at most two minimizers per bin can be skewed, and the rest form one row.
    skewed_minimizer = when(2 * col("n") > samples_per_bin, col("minimizer"))
    sample_counts = dict(
        counts.agg(total).groupBy(skewed_minimizer).agg(total).collect()
    )
    n_bins = max(
        sum(sample_counts.values()) // samples_per_bin,
        2 * get_parallelism(sequences.sparkSession),
    )
    return BinPlan(
        k, n_bins, bin_size, np.array(sorted(sample_counts.keys() - {None}), np.int64)
    )


def extract_binned_runs(
    sequences: DataFrame, bins: BinPlan, *, once_each: bool = False
) -> DataFrame:
    """Replace ``sequence`` with its k-mer runs, each with its ``position``.

    With ``once_each``, k-mers are deduplicated within each row, keeping the first occurrence.
    """

    def build_runs(windows: Windows) -> tuple[np.ndarray, Columns]:
        windows = windows.once_per_row() if once_each else windows
        offsets, columns = pack_runs(windows, bins.of_windows(windows))
        run_heads = replace(windows, starts=windows.starts[offsets[:-1]])
        return run_heads.rows(), columns | {
            "position": run_heads.positions().astype(np.int32)
        }

    return map_windows(sequences, bins.k, build_runs, f"{RUN_SCHEMA}, position int")


def count_binned_kmers(
    sequences: DataFrame, bins: BinPlan, min_count: int = 1, *, as_lists: bool = False
) -> DataFrame:
    """Return each canonical ``kmer`` with its count ``n`` and ``bin``, if ``n >= min_count``.

    With ``as_lists``, counts are omitted and the k-mers are packed with ``pack_kmer_lists``, which
    suits a lookup table.
    """

    def count_bin(runs: Batches) -> Iterator[pa.RecordBatch]:
        runs = iter(runs)
        first_batch = next(runs)
        kmer_chunks = (
            unpack_runs(batch, bins.k)[-1]
            for batch in itertools.chain([first_batch], runs)
        )
        kmers, counts = count_unique_values(
            (np.minimum(chunk, opposite(chunk, bins.k)) for chunk in kmer_chunks),
            bins.size,
        )
        columns = {
            "kmer": kmers,
            "n": counts,
            "bin": pa.repeat(first_batch["bin"][0], len(counts)),
        }
        frequent_kmers = pa.record_batch(columns).filter(counts >= min_count)
        if as_lists:
            frequent_kmers = pack_kmer_lists(
                frequent_kmers["kmer"].to_numpy(), frequent_kmers["bin"].to_numpy()
            )
        yield frequent_kmers

    runs = extract_binned_runs(
        fan_out(split_into_kmer_tiles(sequences.select("sequence"), bins.k)), bins
    )
    schema = KMER_LIST_SCHEMA if as_lists else "kmer bigint, n bigint, bin int"
    return bins.apply(runs.drop("position"), count_bin, schema)


def count_kmers(sequences: DataFrame, k: int) -> DataFrame:
    """Return each distinct canonical ``kmer`` with its occurrence count ``n``."""
    return count_binned_kmers(sequences, plan_bins(sequences, k)).drop("bin")


def compute_spectrum(sequences: DataFrame, k: int) -> DataFrame:
    """Count the distinct canonical k-mers (``n_kmers``) at each ``multiplicity``."""
    by_multiplicity = count_kmers(sequences, k).groupBy(col("n").alias("multiplicity"))
    return by_multiplicity.agg(count("*").alias("n_kmers"))


def build_kmer_sketches(
    sequences: DataFrame, group_col: str, k: int, n_bands: int, band_width: int
) -> DataFrame:
    """Build partial one-permutation MinHash sketches for each value of the non-null ``group_col``.

    k-mers are hashed uniformly onto ``[0, n_bands * band_width)``; the integer part of a hash is
    its *bin*. Each row holds the minimum hash, or null, for every bin of one ``band``; combine rows
    with ``merge_band_sketches``. Duplicate sequences have no effect, and no sequence is shuffled.
    """
    n_bins = n_bands * band_width
    bin_cols = _bin_columns(band_width)

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (group_key,), group_batches in groupby_batches(batches, group_col):
            min_hashes = np.full((n_bands, band_width), np.inf)
            for kmers in iter_kmers(group_batches, k):
                hashes = (hash64(kmers) >> 12).view(np.int64) * (n_bins / 2**52)
                np.minimum.at(min_hashes.ravel(), hashes.astype(np.int64), hashes)
            bands = np.flatnonzero(min_hashes.min(axis=1) < np.inf)
            values = min_hashes[bands].ravel()
            offsets = np.arange(len(bands) + 1) * band_width
            hashes = pa.ListArray.from_arrays(
                offsets, pa.array(values, mask=values == np.inf)
            )
            group_keys = pa.repeat(group_key, len(bands))
            yield pa.record_batch(
                {group_col: group_keys, "band": bands, "bins": hashes}
            )

    schema = f"{group_col} string, band bigint, bins array<double>"
    return (
        split_into_kmer_tiles(
            sequences.select(group_col, "sequence").sortWithinPartitions(group_col), k
        )
        .mapInArrow(lambda batches: coalesce_batches(sketch_partition(batches)), schema)
        .select(
            group_col,
            "band",
            *(get("bins", i).alias(name) for i, name in enumerate(bin_cols)),
        )
    )


def _bin_columns(band_width: int) -> list[str]:
    return [f"bin_{i}" for i in range(band_width)]


def merge_band_sketches(band_width: int) -> Column:
    """Aggregate a band's partial sketches into the minimum ``hashes`` of its non-empty bins."""
    return array_compact(array(*map(F.min, _bin_columns(band_width)))).alias("hashes")


def estimate_cardinality(n_bins: int) -> Column:
    """Aggregate a sketch's merged bands into a maximum-likelihood count of distinct k-mers.

    The relative standard error is at most ``1 / sqrt(n_bins)``.
    """
    n_filled = F.sum(array_size("hashes"))
    fractional_sum = aggregate(
        "hashes", lit(0.0), lambda acc, min_hash: acc + min_hash % 1
    )
    return F.round(
        n_filled * n_bins / (F.sum(fractional_sum) + (n_bins - n_filled))
    ).cast("bigint")
