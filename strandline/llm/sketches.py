"""Shingle sets and bottom-k sketches, and their comparison inside a task."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from strandline.functions.buffers import flatten_strings, row_sums
from strandline.llm.characters import sizes_to_offsets, expand_counts, mix64

_HASH_MULTIPLIER = np.uint64(0xA0761D6478BD642F)
_MAX_CHUNK_CELLS = 1 << 22


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """The sorted, distinct 64-bit hashes of each text's runs of ``width`` words.

    Words lie between ASCII white space, and A-Z count as a-z. A text with fewer words has one
    shingle of them all, and one without words has none.
    """
    words, bounds = _word_hashes(texts)
    shingles = _rolling_hashes(words, width)
    sets = []
    for first, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if end - first >= width:
            own = np.sort(shingles[first : end - width + 1])
            sets.append(own[np.concatenate(([True], own[1:] != own[:-1]))])
        else:
            sets.append(_rolling_hashes(words[first:end], max(end - first, 1)))
    return sets


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    pieces = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = pieces.flatten().dictionary_encode()
    letters, edges = flatten_strings(encoded.dictionary)
    lengths = np.diff(edges)
    codes = encoded.indices.to_numpy()
    places = expand_counts(lengths)[1].astype(np.uint64)
    terms = mix64(
        ((places << np.uint64(8)) + letters + np.uint64(1)) * _HASH_MULTIPLIER
    )
    hashes = mix64(row_sums(terms.view(np.int64), edges).view(np.uint64))
    is_word = lengths[codes] > 0
    return hashes[codes[is_word]], sizes_to_offsets(is_word)[pieces.offsets.to_numpy()]


def _rolling_hashes(words: np.ndarray, width: int) -> np.ndarray:
    count = max(len(words) - width + 1, 0)
    total = np.zeros(count, np.uint64)
    for place in range(width):
        total = total * _HASH_MULTIPLIER + words[place : place + count]
    return mix64(total).view(np.int64)


def min_shared_values(threshold: float, sample_size: int, miss_chance: float) -> int:
    """How many values of a sample from their union two sets must share to be worth verifying.

    Sets with a similarity of ``threshold`` share fewer with at most ``miss_chance``.
    """
    chance = 0.0
    for shared in range(sample_size):
        others = sample_size - shared
        chance += (
            math.comb(sample_size, shared)
            * threshold**shared
            * (1 - threshold) ** others
        )
        if chance > miss_chance:
            return max(shared, 1)
    return sample_size


def pairwise_intersection_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """The number of values that any two of the sets have in common; the diagonal is not filled.

    Only inverted lists of two or more sets matter. They become the columns of a 0/1 matrix, a
    bounded number at a time, whose product with itself counts the overlaps.
    """
    owners = np.repeat(np.arange(len(sets)), [len(values) for values in sets])
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    repeats = np.concatenate(([False], np.diff(values[order]) == 0, [False]))
    is_listed = repeats[1:] | repeats[:-1]
    owners = owners[order][is_listed]
    lists = np.cumsum(~repeats[:-1][is_listed]) - 1
    n_lists = int(lists[-1]) + 1 if len(lists) else 0
    counts = np.zeros((len(sets), len(sets)), np.int64)
    step = max(_MAX_CHUNK_CELLS // len(sets), 1)
    for first in range(0, n_lists, step):
        part = slice(*np.searchsorted(lists, (first, first + step)))
        holds = np.zeros((len(sets), min(step, n_lists - first)), np.float32)
        holds[owners[part], lists[part] - first] = 1
        counts += (holds @ holds.T).astype(np.int64)
    np.fill_diagonal(counts, 0)
    return counts


def union_sketch_counts(
    sketches: Sequence[np.ndarray], k: int
) -> tuple[np.ndarray, np.ndarray]:
    """For any two bottom-``k`` sketches: the shared and all values in the sketch of their union.

    Up to the lower of the two sketches' last values, both sets are known in full. The union's
    values up to there are a uniform sample of it, so the ratio estimates the Jaccard similarity.
    """
    everything = np.iinfo(np.int64).max
    horizons = np.array([own[-1] if len(own) == k else everything for own in sketches])
    seen = np.stack([np.searchsorted(own, horizons, "right") for own in sketches])
    shared = pairwise_intersection_sizes(sketches)
    return shared, seen + seen.T - shared
