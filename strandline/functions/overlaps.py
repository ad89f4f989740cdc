"""Merging of overlapping paired-end reads."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from strandline.functions.buffers import flatten_strings, flatten_scores

# One-hot encoding with no bit set for N: two bases match if their bitwise AND is non-zero.
_BASE_BITS = np.zeros(256, np.uint8)
_BASE_BITS[list(b"ACGT")] = [1, 2, 4, 8]

Sequences = tuple[np.ndarray, np.ndarray]


def _find_longest_overlaps(
    left: Sequences, right: Sequences, min_overlap: int, bases_per_mismatch: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each pair's overlap length (0 if there is none) and mismatch count.

    Pairs are bucketed by length, and each candidate overlap is tested on a whole bucket at once.
    """
    (x, x_offsets), (y, y_offsets) = left, right
    max_overlaps = np.minimum(np.diff(x_offsets), np.diff(y_offsets))
    overlaps, mismatches = np.zeros((2, len(max_overlaps)), np.int64)
    buckets = np.where(max_overlaps >= min_overlap, np.frexp(max_overlaps)[1], 0)
    for bucket in np.unique(buckets[buckets > 0]):
        pairs = np.flatnonzero(buckets == bucket)
        positions = np.arange(max_overlaps[pairs].max())[:, None]
        suffixes = _BASE_BITS[
            x.take(x_offsets[pairs + 1] - len(positions) + positions, mode="clip")
        ]
        prefixes = _BASE_BITS[y.take(y_offsets[pairs] + positions, mode="clip")]
        for length in range(min_overlap, len(positions) + 1):
            is_mismatch = (suffixes[-length:] & prefixes[:length]) == 0
            n_mismatches = is_mismatch.sum(axis=0, dtype=np.min_scalar_type(length))
            is_valid = (n_mismatches <= length // bases_per_mismatch) & (
                length <= max_overlaps[pairs]
            )
            overlaps[pairs[is_valid]], mismatches[pairs[is_valid]] = (
                length,
                n_mismatches[is_valid],
            )
    return overlaps, mismatches


def _expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges given by ``starts`` and ``lengths``."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def _merge_sequences(
    left: Sequences, right: Sequences, scores: list, overlaps: np.ndarray
) -> pa.Array:
    (x, x_offsets), (y, y_offsets), (x_scores, y_scores) = left, right, scores
    offsets = x_offsets + y_offsets - np.concatenate(([0], np.cumsum(overlaps)))
    x_idx = _expand_ranges(x_offsets[1:] - overlaps, overlaps)
    y_idx = _expand_ranges(y_offsets[:-1], overlaps)
    use_y = np.ones(len(y), bool)
    use_y[y_idx] = y_scores[y_idx] > x_scores[x_idx]
    merged = np.empty(offsets[-1], np.uint8)
    merged[_expand_ranges(offsets[:-1], np.diff(x_offsets))] = x
    merged[
        _expand_ranges(offsets[1:] - np.diff(y_offsets), np.diff(y_offsets))[use_y]
    ] = y[use_y]
    buffers = map(pa.py_buffer, (offsets.astype(np.int32), merged))
    return pa.StringArray.from_buffers(len(overlaps), *buffers)


def merge_overlap(
    left: tuple[Column, Column],
    right: tuple[Column, Column],
    min_overlap: int,
    bases_per_mismatch: int,
) -> Column:
    """Merge two same-strand (upper-case sequence, scores) reads at their longest valid overlap.

    The result has ``overlap_bases``, ``n_mismatches`` and ``merged``, all null if there is no such
    overlap. Within the overlap, the base with the higher score is used; ties go to the left read.
    """

    @arrow_udf("overlap_bases bigint, n_mismatches bigint, merged string")
    def merge_mates(
        x: pa.Array, x_scores: pa.Array, y: pa.Array, y_scores: pa.Array
    ) -> pa.Array:
        mates = flatten_strings(x), flatten_strings(y)
        scores = [
            flatten_scores(array)[0].fill_null(0).to_numpy()
            for array in (x_scores, y_scores)
        ]
        overlaps, mismatches = _find_longest_overlaps(
            *mates, min_overlap, bases_per_mismatch
        )
        arrays = [
            pa.array(overlaps),
            pa.array(mismatches),
            _merge_sequences(*mates, scores, overlaps),
        ]
        names = ["overlap_bases", "n_mismatches", "merged"]
        return pa.StructArray.from_arrays(arrays, names, mask=pa.array(overlaps == 0))

    return merge_mates(*left, *right)
