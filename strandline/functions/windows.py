"""Sliding windows over an Arrow batch of sequences: DNA k-mers and protein words.

A k-mer is k consecutive bases (A, C, G or T, case-insensitive), packed two bits per base into a
64-bit integer, which preserves lexicographic order. Its *canonical* form is the smaller of the
k-mer and its reverse complement.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass, replace
from string import ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array_distinct, arrow_udf

from strandline.functions.buffers import (
    flatten_strings,
    find_frequent_indices,
    find_run_offsets,
)

MAX_K = 31
MAX_WORD_LENGTH = 12
MINIMIZER_LENGTH = 21

# Small enough for all intermediate arrays to fit in the CPU cache.
_LETTERS_PER_STEP = 1 << 15
_INVALID_BASE = 4
_BASE_CODES = np.full(256, _INVALID_BASE, np.uint8)
_BASE_CODES[list(b"ACGTacgt")] = [0, 1, 2, 3] * 2
_BITS_PER_RESIDUE = 5
_RESIDUE_CODES = np.uint8(
    [f"{ascii_uppercase}*_".find(chr(code)) + 1 for code in range(256)]
)


def hash64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers to unsigned values. The hash is bijective, so it has no collisions."""
    mixed = (values.view(np.uint64) + 1) * 0x9E3779B97F4A7C15
    return (mixed ^ mixed >> 32) * 0xD6E8FEB86659FD93


def opposite(kmers: np.ndarray, k: int) -> np.ndarray:
    """Return the reverse complements of packed k-mers."""
    bits = (~kmers).byteswap().view(np.uint64)
    for width, mask in ((4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333)):
        bits = (bits & mask) << width | bits >> width & mask
    return (bits >> 64 - 2 * k).view(np.int64)


@dataclass(frozen=True)
class Windows:
    """The k-mers of consecutive rows. Returned arrays have one value per k-mer, in sequence order.

    ``bits`` holds the rows' concatenated base codes, and ``starts`` the offset of each k-mer.
    """

    k: int
    first_row: int
    bounds: np.ndarray
    bits: np.ndarray
    starts: np.ndarray

    def rows(self) -> np.ndarray:
        """Return each k-mer's row index within the batch."""
        kmers_per_row = np.diff(np.searchsorted(self.starts, self.bounds))
        return np.repeat(np.arange(len(kmers_per_row)) + self.first_row, kmers_per_row)

    def positions(self) -> np.ndarray:
        """Return each k-mer's zero-based position within its row's sequence."""
        return self.starts - self.bounds[self.rows() - self.first_row]

    def kmers(self, canonical: bool = True) -> np.ndarray:
        """Return the k-mers as packed integers."""
        packed = (
            _canonical_kmers(self.bits, self.k)
            if canonical
            else _pack(self.bits, self.k)
        )
        return packed[self.starts].astype(np.int64)

    def minimizers(self, length: int = MINIMIZER_LENGTH) -> np.ndarray:
        """Return the minimum hash over each k-mer's canonical subwords.

        Equal k-mers share a minimizer on either strand, as do most adjacent k-mers in a sequence.
        """
        words = _canonical_kmers(self.bits, min(self.k, length)).astype(np.int64)
        return self._smallest(hash64(words), length).view(np.int64)

    def anchors(self) -> "Windows":
        """Return each k-mer's leftmost minimum-hash subword on the given strand, deduplicated.

        A k-mer's anchor is at the same offset within it wherever the k-mer occurs.
        """
        length = min(self.k, MINIMIZER_LENGTH)
        hashes = hash64(_pack(self.bits, length).astype(np.int64))
        sort_keys = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
        offsets = self._smallest(sort_keys, length).astype(np.uint32).astype(np.int64)
        return replace(self, k=length, starts=offsets[find_run_offsets(offsets)[:-1]])

    def once_per_row(self) -> "Windows":
        """Deduplicate canonical k-mers within each row, keeping the first occurrence."""
        kmers, rows = self.kmers(), self.rows()
        candidates = find_frequent_indices(
            kmers ^ hash64(rows).view(np.int64), allowed=1
        )
        candidates = candidates[np.argsort(kmers[candidates], kind="stable")]
        is_duplicate = (np.diff(kmers[candidates]) == 0) & (
            np.diff(rows[candidates]) == 0
        )
        return replace(
            self, starts=np.delete(self.starts, candidates[1:][is_duplicate])
        )

    def _smallest(self, word_values: np.ndarray, length: int) -> np.ndarray:
        n_words = max(self.k - length, 0) + 1
        n_covered = 1
        while step := min(n_covered, n_words - n_covered):
            word_values = np.minimum(word_values[:-step], word_values[step:])
            n_covered += step
        return word_values[self.starts]


def scan_windows(sequences: pa.Array, k: int) -> Iterator[Windows]:
    """Yield all k-mers of a batch, in chunks of whole rows."""
    letters, batch_bounds = flatten_strings(sequences)
    chunk_starts = np.searchsorted(
        batch_bounds, np.arange(0, batch_bounds[-1], _LETTERS_PER_STEP)
    )
    for first_row, end_row in itertools.pairwise(
        np.unique(np.append(chunk_starts, len(sequences)))
    ):
        codes = _BASE_CODES.take(
            letters[batch_bounds[first_row] : batch_bounds[end_row]]
        )
        bounds = batch_bounds[first_row : end_row + 1] - batch_bounds[first_row]
        invalid_offsets = np.flatnonzero(codes == _INVALID_BASE)
        segment_starts = np.sort(np.concatenate((bounds[:-1], invalid_offsets + 1)))
        segment_ends = np.sort(np.concatenate((bounds[1:], invalid_offsets)))
        starts = _window_starts(segment_starts, segment_ends, k)
        if len(starts):
            yield Windows(k, first_row, bounds, codes & 3, starts)


def protein_words(protein: Column, length: int) -> Column:
    """Return the distinct ``length``-residue words of a valid upper-case protein, as integers."""
    if not 1 <= length <= MAX_WORD_LENGTH:
        raise ValueError(f"a word has 1 to {MAX_WORD_LENGTH} letters, not {length}")

    @arrow_udf("array<bigint>")
    def pack_words(proteins: pa.Array) -> pa.Array:
        letters, bounds = flatten_strings(proteins)
        starts = _window_starts(bounds[:-1], bounds[1:], length)
        words = _pack(_RESIDUE_CODES.take(letters), length, _BITS_PER_RESIDUE)[starts]
        return pa.ListArray.from_arrays(
            np.searchsorted(starts, bounds), words.astype(np.int64)
        )

    return array_distinct(pack_words(protein))


def _window_starts(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Return the start offset of every window of size ``length`` that fits within one segment."""
    counts = np.maximum(ends - starts - length + 1, 0)
    skipped = starts - (np.cumsum(counts) - counts)
    return np.arange(counts.sum()) + np.repeat(skipped, counts)


def _canonical_kmers(bits: np.ndarray, k: int) -> np.ndarray:
    return np.minimum(_pack(bits, k), _pack(3 - bits[::-1], k)[::-1].copy())


def _pack(codes: np.ndarray, k: int, width: int = 2) -> np.ndarray:
    """Pack k codes of ``width`` bits at every position, combining halves in O(log k) steps."""
    if k == 1:
        return codes
    half = k // 2
    halves = _pack(codes, half, width).astype(
        np.min_scalar_type((1 << width * k) - 1), copy=False
    )
    combined = halves[:-half] << width * half | halves[half:]
    return combined[:-1] << width | codes[k - 1 :] if k % 2 else combined
