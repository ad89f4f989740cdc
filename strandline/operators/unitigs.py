"""Assemble reads into unitigs: the maximal non-branching paths of their de Bruijn graph.

Solid k-mers are linked by overlaps of k - 1 bases, and an overlap with in-degree and out-degree one
can be compacted. Each k-mer is sent to the bins of both its overlaps, so each bin can compute the
degrees of its overlaps and compact them locally. The resulting fragments have open ends at k-mers
that belong to two bins.

Each merge pass shuffles every fragment by its open end with the smaller hash, and merges two
fragments that share that key. A pass closes a third of the open ends, so even a chromosome takes
only a few dozen passes over a shrinking table. At most two fragments share an end, so there is no
key skew. Both strands are assembled the same way, and one is dropped at the end.
"""

import itertools
from collections.abc import Iterator
from dataclasses import replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    element_at,
    format_string,
    get,
    lit,
    sort_array,
    struct,
    substr,
    when,
    xxhash64,
    zeroifnull,
)

from strandline.functions.buffers import row_sums, find_run_offsets, count_unique_values
from strandline.functions.columns import bind, expand_struct_once
from strandline.functions.letters import extract_subsequences, reverse_complement
from strandline.functions.windows import Windows, opposite
from strandline.operators.kmer_bins import (
    RUN_SCHEMA,
    Batches,
    BinPlan,
    pack_runs,
    unpack_runs,
)
from strandline.operators.kmers import (
    Columns,
    decode_kmer,
    split_into_kmer_tiles,
    map_windows,
    plan_bins,
)
from strandline.operators.layout import fan_out
from strandline.operators.skew import with_row_number
from strandline.operators.validation import select_valid_records
from strandline.tables import CONTIGS, READS
from strandline.workspace import materialize_with_metrics, stores_result

_PASSES_PER_TABLE = 5
# Flags in the two bits below a packed k-mer that mark which of its overlaps is in another bin.
_OPEN_LEFT, _OPEN_RIGHT = 1, 2


@stores_result
def assemble_unitigs(reads: DataFrame, k: int = 31, min_count: int = 2) -> DataFrame:
    """Assemble unitigs from the k-mers that occur at least ``min_count`` times in valid reads.

    ``sequence`` is the canonical form: the smallest in byte order across both strands and, if the
    unitig ``is_circular``, across all rotations. ``n_occurrences`` is the sum of its k-mer counts.
    """
    if k % 2 == 0 or k < 3:
        raise ValueError(
            f"k must be odd, so that no k-mer is its own reverse complement, not {k}"
        )
    tiles = split_into_kmer_tiles(
        select_valid_records(reads, READS, "sequence").select("sequence"), k
    )
    bins = plan_bins(tiles, k - 1)
    fragments = _build_fragments(fan_out(tiles), bins, min_count)
    is_open = ~col("left").eqNullSafe(col("right"))
    completed = []
    seeds = itertools.count()
    n_open = True
    while n_open:
        for seed in itertools.islice(seeds, _PASSES_PER_TABLE):
            fragments = _merge_fragments(fragments, bins, seed)
        materialized, n_open = materialize_with_metrics(
            fragments, "fragments", count_if(is_open)
        )
        completed.append(materialized.where(~is_open))
        fragments = materialized.where(is_open)

    is_circular = col("left").isNotNull()
    sequence = col("sequence")
    forward, reverse = (
        when(
            is_circular, bind(strand, lambda cycle: _min_rotation(cycle, k))
        ).otherwise(strand)
        for strand in (sequence, reverse_complement(sequence))
    )
    unitigs = reduce(DataFrame.union, completed).select(
        col("n").alias("n_occurrences"),
        is_circular.alias("is_circular"),
        expand_struct_once(
            struct(forward.alias("sequence"), reverse.alias("opposite"))
        ),
    )
    length = F.length(sequence).cast("bigint").alias("length")
    canonical = unitigs.where(sequence < col("opposite"))
    return canonical.select(sequence, length, "n_occurrences", "is_circular")


def unitigs_to_contigs(unitigs: DataFrame, file_path: str) -> DataFrame:
    """Convert unitigs to the contig table of one assembly, numbered in ``sequence`` sort order."""
    topology = when(col("is_circular"), "circular").otherwise("linear")
    columns = {
        "seq_id": concat(lit("unitig_"), "number"),
        "description": format_string(
            "occurrences=%d topology=%s", "n_occurrences", topology
        ),
        "record_id": col("number") - 1,
        "file_path": lit(file_path),
    }
    return CONTIGS.project(
        with_row_number(unitigs, [], ["sequence"], "number").withColumns(columns)
    )


def _build_fragments(tiles: DataFrame, bins: BinPlan, min_count: int) -> DataFrame:
    """Compact each bin into fragments. ``left`` and ``right`` hold the k-mer at an open end, or null."""
    k = bins.k + 1

    def build_runs(windows: Windows) -> tuple[np.ndarray, Columns]:
        overlaps = replace(
            windows,
            k=bins.k,
            starts=np.concatenate((windows.starts, windows.starts + 1)),
        )
        left_bins, right_bins = bins.of_windows(overlaps).reshape(2, -1)
        indices = np.repeat(np.arange(len(left_bins)), 1 + (left_bins != right_bins))
        target_bins = np.where(
            np.diff(indices, prepend=-1), left_bins[indices], right_bins[indices]
        )
        offsets, columns = pack_runs(
            replace(windows, starts=windows.starts[indices]), target_bins
        )
        first = indices[offsets[:-1]]
        last = indices[offsets[1:] - 1]
        open_ends = {
            "enters": left_bins[first] != columns["bin"],
            "leaves": right_bins[last] != columns["bin"],
        }
        return windows.rows()[first], columns | open_ends

    def unpack_marked_kmers(batch: pa.RecordBatch) -> np.ndarray:
        row_indices, _, kmers = unpack_runs(batch, k)
        marked = kmers << 2
        offsets = find_run_offsets(row_indices)
        marked[offsets[:-1]] |= _OPEN_LEFT * np.asarray(batch["enters"])
        marked[offsets[1:] - 1] |= _OPEN_RIGHT * np.asarray(batch["leaves"])
        return np.minimum(marked, _reverse_complement_marked(marked, k))

    def assemble_bin(batches: Batches) -> Iterator[pa.RecordBatch]:
        marked, counts = count_unique_values(
            map(unpack_marked_kmers, batches), bins.size
        )
        solid = marked[counts >= min_count]
        counts = counts[counts >= min_count]
        if len(solid):
            yield _build_chains(
                np.concatenate((solid, _reverse_complement_marked(solid, k))),
                np.tile(counts, 2),
                k,
            )

    binned_runs = map_windows(
        tiles, k, build_runs, f"{RUN_SCHEMA}, enters boolean, leaves boolean"
    )
    schema = "head bigint, tail string, n bigint, left bigint, right bigint"
    sequence = concat(decode_kmer(col("head"), k - 1), "tail").alias("sequence")
    return bins.apply(binned_runs, assemble_bin, schema).select(
        sequence, "n", "left", "right"
    )


def _reverse_complement_marked(marked: np.ndarray, k: int) -> np.ndarray:
    """Reverse-complement marked k-mers and swap their open-end flags."""
    return (
        opposite(marked >> 2, k) << 2
        | (marked & _OPEN_LEFT) << 1
        | (marked & _OPEN_RIGHT) >> 1
    )


def _find_predecessors(kmers: np.ndarray, flags: np.ndarray, k: int) -> np.ndarray:
    """Return the index of each k-mer's predecessor in its chain, or its own index if it has none."""

    def find_unique_overlaps(
        overlaps: np.ndarray, open_flag: int
    ) -> tuple[np.ndarray, np.ndarray]:
        indices = np.flatnonzero(flags & open_flag == 0)
        indices = indices[np.argsort(overlaps[indices])]
        offsets = find_run_offsets(overlaps[indices])
        indices = indices[offsets[:-1][np.diff(offsets) == 1]]
        return indices, overlaps[indices]

    incoming, suffixes = find_unique_overlaps(kmers & (1 << 2 * k - 2) - 1, _OPEN_RIGHT)
    outgoing, prefixes = find_unique_overlaps(kmers >> 2, _OPEN_LEFT)
    _, suffix_indices, prefix_indices = np.intersect1d(
        suffixes, prefixes, assume_unique=True, return_indices=True
    )
    sources = incoming[suffix_indices]
    targets = outgoing[prefix_indices]
    is_linked = kmers[targets] != opposite(kmers[sources], k)
    predecessors = np.arange(len(kmers))
    predecessors[targets[is_linked]] = sources[is_linked]
    return predecessors


def _build_chains(marked: np.ndarray, counts: np.ndarray, k: int) -> pa.RecordBatch:
    """Link k-mers into chains. ``head`` is the first overlap; ``tail`` has each k-mer's last base."""
    kmers = marked >> 2 & (1 << 2 * k) - 1
    flags = marked & 3
    predecessors = _find_predecessors(kmers, flags, k)
    roots, rank = predecessors.copy(), (
        predecessors != np.arange(len(predecessors))
    ).astype(np.int64)
    active = np.flatnonzero(rank)
    for _ in range(len(predecessors).bit_length()):
        rank[active] += rank[roots[active]]
        roots[active] = roots[roots[active]]
        active = active[rank[roots[active]] > 0]

    # K-mers still active after pointer jumping are in a cycle. Each link becomes a fragment with two open ends.
    roots[active], rank[active], flags[active] = (
        len(kmers) + np.arange(len(active)),
        1,
        _OPEN_RIGHT,
    )
    kmers = np.append(kmers, kmers[predecessors[active]])
    roots = np.append(roots, roots[active])
    flags = np.append(flags, np.full(len(active), _OPEN_LEFT))
    rank, counts = (np.pad(values, (0, len(active))) for values in (rank, counts))

    order = np.argsort(roots << 32 | rank)
    offsets = find_run_offsets(roots[order])
    first = order[offsets[:-1]]
    last = order[offsets[1:] - 1]
    bases = np.frombuffer(b"ACGT", np.uint8)[kmers[order] & 3]
    buffers = map(pa.py_buffer, (offsets.astype(np.int32), bases))
    columns = {
        "head": kmers[first] >> 2,
        "tail": pa.StringArray.from_buffers(len(first), *buffers),
        # Count a k-mer shared by two fragments only in the one where it comes last.
        "n": row_sums(np.where(flags & _OPEN_LEFT, 0, counts)[order], offsets),
        "left": pa.array(kmers[first], mask=flags[first] & _OPEN_LEFT == 0),
        "right": pa.array(kmers[last], mask=flags[last] & _OPEN_RIGHT == 0),
    }
    return pa.record_batch(columns)


def _merge_fragments(fragments: DataFrame, bins: BinPlan, seed: int) -> DataFrame:
    k = bins.k + 1
    left = col("left")
    right = col("right")
    left_hash_is_smaller = xxhash64(left, lit(seed)) < xxhash64(right, lit(seed))
    use_left = left.isNotNull() & (right.isNull() | left_hash_is_smaller)
    merge_end = coalesce(when(use_left, left), right)
    # Key a fragment with no open ends by its first k-mer so that it stays in its own group.
    group_keys = {
        "end": merge_end,
        "alone": when(merge_end.isNull(), F.left("sequence", lit(k))),
    }
    sorted_fragments = sort_array(
        collect_list(struct(use_left, *fragments.columns))
    ).alias("arrived")
    first = get("arrived", 0)
    second = get("arrived", 1)
    grouped = (
        bins.spread(fragments.withColumns(group_keys), *group_keys)
        .groupBy(*group_keys)
        .agg(sorted_fragments)
    )
    return grouped.select(
        concat_ws("", first.sequence, substr(second.sequence, lit(k + 1))).alias(
            "sequence"
        ),
        (first.n + zeroifnull(second.n)).alias("n"),
        first.left.alias("left"),
        element_at("arrived", -1).right.alias("right"),
    )


def _min_rotation(cycle: Column, k: int) -> Column:
    """Return the lexicographically smallest rotation of a circular sequence.

    ``cycle`` must end with a repeat of its first k-mer. The result contains each k-mer once.
    """
    kmers = extract_subsequences(cycle, F.sequence(lit(0), F.length(cycle) - k - 1), k)
    start = bind(
        kmers, lambda values: array_position(values, array_min(values)).cast("int")
    )
    doubled = concat(cycle, substr(cycle, lit(k + 1)))
    return substr(doubled, start, F.length(cycle) - 1)
