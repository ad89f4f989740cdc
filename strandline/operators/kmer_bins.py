"""Partitioning of k-mers into balanced bins, co-locating equal k-mers without a row per k-mer.

A k-mer's bin is derived from its minimizer, so adjacent k-mers in a sequence usually share a bin.
They are shuffled together as a *run* (super-k-mer): a row with the ``bin``, the first k-mer as
``head``, the remaining bases as ``tail``, and the number of k-mers as ``size``. The k-mers of a
skewed minimizer, which would fill a bin by itself, are hashed to bins individually instead.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col

from strandline.functions.buffers import (
    groupby_batches,
    indices_within_groups,
    coalesce_batches,
    find_run_offsets,
)
from strandline.functions.windows import Windows, hash64
from strandline.operators.layout import get_parallelism

RUN_SCHEMA = "bin int, head bigint, tail bigint, size tinyint"
KMER_LIST_SCHEMA = "bin int, kmers array<bigint>"

_MIN_MINIMIZER_LENGTH = 11
_BINS_PER_TASK = 4
# Large enough to amortize Spark's per-row overhead, small enough to keep record batches small.
_KMERS_PER_LIST = 32

Batches = Iterable[pa.RecordBatch]


def bin_minimizers(windows: Windows) -> np.ndarray:
    """Return minimizers short enough to give long runs and long enough to be mostly rare."""
    return windows.minimizers(max(windows.k // 2, _MIN_MINIMIZER_LENGTH))


@dataclass(frozen=True)
class BinPlan:
    """A plan for ``n_bins`` bins of about ``size`` k-mers; ``crowded`` lists skewed minimizers."""

    k: int
    n_bins: int
    size: int
    crowded: np.ndarray

    def of_keys(self, keys: np.ndarray) -> np.ndarray:
        """Hash each 64-bit integer key to a bin."""
        return ((hash64(keys) >> 32) % self.n_bins).astype(np.int32)

    def of_windows(self, windows: Windows) -> np.ndarray:
        """Return the bin of each k-mer, which is the same on both strands."""
        keys = bin_minimizers(windows)
        if len(self.crowded):
            keys = np.where(np.isin(keys, self.crowded), windows.kmers(), keys)
        return self.of_keys(keys)

    def spread(self, df: DataFrame, *partition_cols: str) -> DataFrame:
        """Repartition into enough partitions to keep each task small."""
        n_partitions = max(
            get_parallelism(df.sparkSession), self.n_bins // _BINS_PER_TASK
        )
        return df.repartition(n_partitions, *partition_cols)

    def apply(
        self, df: DataFrame, func: Callable[[Batches], Batches], schema: str
    ) -> DataFrame:
        """Apply ``func`` to the rows of each ``bin``, passed as a stream of record batches."""

        def process_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for _, bin_batches in groupby_batches(batches, "bin"):
                yield from func(bin_batches)

        sorted_df = self.spread(df, "bin").sortWithinPartitions("bin")
        return sorted_df.mapInArrow(
            lambda batches: coalesce_batches(process_bins(batches)), schema
        )

    def look_up(
        self,
        lookup_df: DataFrame,
        probe_df: DataFrame,
        func: Callable[[pa.RecordBatch, Batches], Batches],
        schema: str,
    ) -> DataFrame:
        """Like ``apply``, for bins in ``lookup_df``; ``func`` gets the bin's lookup rows first."""
        lookup_cols = lookup_df.columns
        probe_cols = probe_df.columns

        def process_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            expected_key = lookup_batch = None
            for (sort_key,), group in groupby_batches(batches, "turn"):
                if sort_key % 2 == 0:
                    expected_key = sort_key + 1
                    lookup_batch = pa.concat_batches(
                        [batch.select(lookup_cols) for batch in group]
                    )
                elif sort_key == expected_key:
                    yield from func(
                        lookup_batch, (batch.select(probe_cols) for batch in group)
                    )

        lookup_side = lookup_df.withColumn("turn", 2 * col("bin"))
        # Spark is very slow to serialize long runs of null arrays to Python, so use empty arrays.
        missing_dtypes = lookup_df.drop(*probe_cols).dtypes
        empty_arrays = {
            name: array() for name, dtype in missing_dtypes if dtype.startswith("array")
        }
        probe_side = probe_df.withColumns(empty_arrays | {"turn": 2 * col("bin") + 1})
        combined_df = self.spread(
            lookup_side.unionByName(probe_side, allowMissingColumns=True), "bin"
        )
        sorted_df = combined_df.sortWithinPartitions("turn")
        return sorted_df.mapInArrow(
            lambda batches: coalesce_batches(process_bins(batches)), schema
        )


def pack_kmer_lists(kmers: np.ndarray, bins: np.ndarray) -> pa.RecordBatch:
    """Pack k-mers into rows of a ``bin`` and a short list of its ``kmers``. Runs on executors."""
    order = np.argsort(bins, kind="stable")
    bin_sizes = np.diff(find_run_offsets(bins[order]))
    list_starts = np.flatnonzero(
        indices_within_groups(bin_sizes) % _KMERS_PER_LIST == 0
    )
    kmer_lists = pa.ListArray.from_arrays(
        np.append(list_starts, len(kmers)), kmers[order]
    )
    return pa.record_batch({"bin": bins[order[list_starts]], "kmers": kmer_lists})


def pack_runs(
    windows: Windows, bins: np.ndarray
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Pack binned k-mers into runs and return the run offsets and columns. Runs on executors."""
    indices = np.arange(len(bins))
    segment_lengths = np.diff(
        find_run_offsets(bins, windows.rows(), windows.starts - indices)
    )
    # Cap the run length so that the last k-mer contains the whole tail.
    offsets = np.append(
        indices[indices_within_groups(segment_lengths) % (windows.k + 1) == 0],
        len(bins),
    )
    run_starts = offsets[:-1]
    sizes = np.diff(offsets)
    kmers = windows.kmers(canonical=False)
    return offsets, {
        "bin": bins[run_starts],
        "head": kmers[run_starts],
        "tail": kmers[offsets[1:] - 1] & (1 << 2 * (sizes - 1)) - 1,
        "size": sizes.astype(np.int8),
    }


def unpack_runs(
    runs: pa.RecordBatch, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each k-mer's row index, offset within its run and packed value. Runs on executors."""
    sizes = runs["size"].to_numpy().astype(np.int64)
    row_indices = np.repeat(np.arange(len(sizes)), sizes)
    offsets = indices_within_groups(sizes)
    heads, tails = (runs[name].to_numpy()[row_indices] for name in ("head", "tail"))
    kmers = heads << 2 * offsets | tails >> 2 * (sizes[row_indices] - 1 - offsets)
    return row_indices, offsets, kmers & (1 << 2 * k) - 1
