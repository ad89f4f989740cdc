"""Flat numpy views of Arrow batches, for vectorised per-character and per-score operations."""

import itertools
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BYTES_PER_BATCH = 1 << 22


def flatten_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and the offsets that delimit each string."""
    binary = strings.cast(pa.large_binary())
    binary = binary.fill_null(b"") if binary.null_count else binary
    _, offsets_buffer, data_buffer = binary.buffers()
    bounds = np.frombuffer(offsets_buffer, np.int64, binary.offset + len(binary) + 1)[
        binary.offset :
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def flatten_scores(scores: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the concatenated elements of all lists and the offsets that delimit each list."""
    lengths = pc.list_value_length(scores).fill_null(0).to_numpy()
    return scores.flatten(), np.concatenate(([0], np.cumsum(lengths)))


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum ``values`` between each pair of consecutive offsets in ``bounds``."""
    sums = np.zeros(len(bounds) - 1, np.promote_types(values.dtype, np.int64))
    non_empty = bounds[1:] > bounds[:-1]
    sums[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty], dtype=sums.dtype)
    return sums


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs over which all of the equal-length arrays are constant."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = reduce(
        np.logical_or, (column[1:] != column[:-1] for column in columns)
    )
    return np.flatnonzero(is_boundary)


def indices_within_groups(sizes: np.ndarray) -> np.ndarray:
    """Return each element's index within its group, for consecutive groups of the given sizes."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def groupby_batches(
    batches: Iterable[pa.RecordBatch], *columns: str
) -> Iterator[tuple[tuple, Iterator[pa.RecordBatch]]]:
    """Group rows by non-null key columns like ``itertools.groupby``, yielding groups as batches."""

    def split_by_key() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = (
                batch[name].dictionary_encode().indices.to_numpy() for name in columns
            )
            for start, end in itertools.pairwise(find_run_offsets(*codes).tolist()):
                yield batch[start:end]

    def get_key(batch: pa.RecordBatch) -> tuple:
        return tuple(batch[name][0].as_py() for name in columns)

    return itertools.groupby(split_by_key(), get_key)


def concat_in_chunks(arrays: Iterable[np.ndarray], size: int) -> Iterator[np.ndarray]:
    """Concatenate arrays along their last axis, yielding a chunk as soon as it reaches ``size``."""
    buffered, n_buffered = [], 0
    for array in arrays:
        buffered.append(array)
        n_buffered += array.shape[-1]
        if n_buffered >= size:
            yield np.hstack(buffered)
            buffered, n_buffered = [], 0
    if n_buffered:
        yield np.hstack(buffered)


def count_unique_values(
    arrays: Iterable[np.ndarray], size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct int64 values and their counts, working in chunks of ``size``."""
    values = counts = np.empty(0, np.int64)
    for chunk in concat_in_chunks(arrays, size):
        chunk_counts = np.unique(chunk, return_counts=True)
        values, counts = map(np.concatenate, zip((values, counts), chunk_counts))
        order = np.argsort(values, kind="stable")
        bounds = find_run_offsets(values[order])
        values = values[order[bounds[:-1]]]
        counts = row_sums(counts[order], bounds)
    return values, counts


def coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Combine small batches to amortize the fixed cost of passing each batch to Spark."""
    buffered, n_bytes = [], 0
    for batch in batches:
        buffered.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= _BYTES_PER_BATCH:
            yield pa.concat_batches(buffered)
            buffered, n_bytes = [], 0
    if buffered:
        yield pa.concat_batches(buffered)


def find_in_sorted(
    values: np.ndarray, table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up ``values`` in a sorted, non-empty ``table`` and return the match indices in each."""
    order = np.argsort(values)
    table_indices = np.empty_like(order)
    table_indices[order] = np.searchsorted(table[:-1], values[order])
    match_indices = np.flatnonzero(table[table_indices] == values)
    return match_indices, table_indices[match_indices]


def find_frequent_indices(values: np.ndarray, allowed: int) -> np.ndarray:
    """Return the indices of all values that occur more than ``allowed`` times."""
    sorted_values = np.sort(values)
    frequent = sorted_values[allowed:][
        sorted_values[allowed:] == sorted_values[:-allowed]
    ]
    return (
        np.flatnonzero(pc.is_in(values, pa.array(frequent)))
        if len(frequent)
        else frequent
    )


def spanning_forest_edges(edges: np.ndarray) -> dict[str, np.ndarray]:
    """Reduce a 2 x N edge array to the fewest edges with the same components, within a task."""
    encoded = pa.array(edges.ravel()).dictionary_encode()
    nodes = encoded.dictionary.to_numpy()
    endpoints = encoded.indices.to_numpy().reshape(2, -1)
    node_indices = np.arange(len(nodes), dtype=endpoints.dtype)
    parent = node_indices.copy()
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = parent != node_indices
    return {"a": nodes[is_leaf], "b": nodes[parent[is_leaf]]}
