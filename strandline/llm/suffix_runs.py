"""Sorted runs of sampled suffixes: how a task makes, front-codes, merges and searches them.

Sorting every suffix would move each byte of the corpus as often as a window is long. But a window
can be represented by its *anchor*, the place of its seed (a shorter substring) with the least hash.
That depends on the window's bytes alone, so equal windows have their anchors at the same offset.
Only the suffixes at anchors are sorted, each with the bytes before it that its windows reach, and
no repeated window is missed.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from strandline.functions.buffers import find_run_offsets
from strandline.llm.characters import sizes_to_offsets, expand_counts, mix64
from strandline.llm.loser_tree import merge_sorted_runs

_WORD_BYTES = 8
_HASH_MULTIPLIER = np.uint64(0xA0761D6478BD642F)
_LOW_32_MASK = np.uint64(0xFFFFFFFF)
_NUMERIC_DTYPES = (np.int64, np.int32, np.int32, np.uint8, np.uint8, bool, np.uint8)


@dataclass(frozen=True)
class WindowParams:
    """The sizes that follow from the ``window``, the length in bytes from which repeats count."""

    window: int

    @property
    def seed(self) -> int:
        """The bytes that decide on anchors: whole words, about a third of a window."""
        return max(self.window // 3 // _WORD_BYTES, 1) * _WORD_BYTES

    @property
    def reach(self) -> int:
        """How far before its anchor a window can begin."""
        return self.window - self.seed


class Suffixes(NamedTuple):
    """Suffixes in columns; the bytes that no window of a suffix reaches are 0.

    A suffix starts at ``position`` of document ``doc``. It stands for the windows that begin from
    ``nearest`` to ``farthest`` bytes before it. ``ahead`` has its own bytes and ``behind`` those
    before it, backwards. In periodic text it also stands for equal suffixes, at most a window
    apart, up to ``extent`` bytes further on. ``is_single`` marks a window of a hot seed.
    """

    doc: np.ndarray
    position: np.ndarray
    extent: np.ndarray
    nearest: np.ndarray
    farthest: np.ndarray
    is_single: np.ndarray
    ahead: np.ndarray
    behind: np.ndarray

    def take(self, rows: np.ndarray | slice) -> "Suffixes":
        """The suffixes in some rows."""
        if isinstance(rows, slice):
            return Suffixes(*(column[rows] for column in self))
        return Suffixes(*(column.take(rows, axis=0) for column in self))


class Spans(NamedTuple):
    """Ranges of bytes in documents, with the ends excluded."""

    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray


class Passages(NamedTuple):
    """Parts of documents end to end in ``text``; part i begins at ``starts[i]`` of ``docs[i]``."""

    text: np.ndarray
    bounds: np.ndarray
    docs: np.ndarray
    starts: np.ndarray


def concat_suffixes(parts: Sequence[Suffixes]) -> Suffixes:
    """Several sets of suffixes one after another."""
    return Suffixes(*map(np.concatenate, zip(*parts)))


def anchors(passages: Passages, shape: WindowParams) -> tuple[np.ndarray, ...]:
    """Each anchor's place in the text, its seed's hash, and its first and last window's start."""
    n_windows = len(passages.text) - shape.window + 1
    words = np.ndarray(
        len(passages.text) - _WORD_BYTES + 1, "<u8", passages.text, strides=(1,)
    )
    n_seeds = n_windows + shape.reach
    seeds = np.zeros(n_seeds, np.uint64)
    for offset in range(0, shape.seed, _WORD_BYTES):
        seeds ^= seeds >> np.uint64(32)
        seeds += words[offset : offset + n_seeds]
        seeds *= _HASH_MULTIPLIER
    # With the place in its lower half, the least value names the leftmost of the least seeds.
    least = seeds & ~_LOW_32_MASK | np.arange(n_seeds, dtype=np.uint64)
    covered = 1
    while step := min(covered, shape.reach + 1 - covered):
        least = np.minimum(least[:-step], least[step:])
        covered = covered + step
    chosen = least.astype(np.int32)
    straddling = passages.bounds[1:-1, None] - np.arange(1, shape.window)
    chosen[straddling.ravel()] = -1
    edges = find_run_offsets(chosen)
    is_real = chosen[edges[:-1]] >= 0
    first = edges[:-1][is_real]
    last = edges[1:][is_real] - 1
    return chosen[first], mix64(seeds[chosen[first]]), first, last


def sample_suffixes(
    passages: Passages, shape: WindowParams, is_hot: Callable
) -> Suffixes:
    """The suffixes at the anchors of passages that are each at least a window long.

    Where ``is_hot`` says so of a seed's hash, each of its windows becomes a suffix of its own and
    is routed by all its bytes, so that the seed's many surroundings do not meet in one place.
    """
    places, routes, first, last = anchors(passages, shape)
    hot = is_hot(routes)
    owners, steps = expand_counts(last[hot] - first[hot] + 1)
    single = first[hot][owners] + steps
    places, first, last = (
        np.concatenate((own[~hot], single)) for own in (places, first, last)
    )
    nearest = (places - last).astype(np.uint8)
    farthest = (places - first).astype(np.uint8)
    ahead = _extract_padded_rows(
        passages.text, places, shape.window - nearest, shape.window
    )
    behind = _extract_padded_rows(
        passages.text[::-1], len(passages.text) - places, farthest, shape.reach
    )
    passage = np.searchsorted(passages.bounds, places, "right") - 1
    position = (places + (passages.starts - passages.bounds[:-1])[passage]).astype(
        np.int32
    )
    doc = passages.docs[passage]
    extent = np.zeros_like(position)
    is_single = np.arange(len(places)) >= len(places) - len(single)
    return Suffixes(doc, position, extent, nearest, farthest, is_single, ahead, behind)


def partition_hashes(suffixes: Suffixes, shape: WindowParams) -> np.ndarray:
    """A hash for each suffix, which it shares with all that could have a window in common."""

    def hashed(words: np.ndarray) -> np.ndarray:
        total = np.zeros(len(words), np.uint64)
        for column in words.T:
            total = mix64(total + column)
        return total

    words = suffixes.ahead.view("<u8")
    hashes = hashed(words[:, : shape.seed // _WORD_BYTES])
    hashes[suffixes.is_single] = hashed(words[suffixes.is_single])
    return hashes


def build_sorted_run(suffixes: Suffixes, shape: WindowParams) -> Suffixes:
    """Sort suffixes that are in text order by their bytes, and fold those of periodic text."""
    run = suffixes.take(_argsort_rows(suffixes.ahead))
    gaps = np.diff(run.position)
    near = np.flatnonzero(
        (run.doc[1:] == run.doc[:-1]) & (gaps >= 0) & (gaps <= shape.window)
    )
    for column in (run.is_single, run.nearest, run.farthest, run.ahead, run.behind):
        is_equal = column[near] == column[near + 1]
        near = near[is_equal.all(axis=1) if column.ndim == 2 else is_equal]
    if not len(near):
        return run
    edges = np.delete(np.arange(len(run.doc) + 1), near + 1)
    folded = run.take(edges[:-1])
    return folded._replace(extent=run.position[edges[1:] - 1] - folded.position)


def front_encode(run: Suffixes, shape: WindowParams) -> tuple[bytes, bytes]:
    """A sorted run's numbers and letters; a suffix omits what it shares with the one before it."""
    shared = _common_prefix_lengths(run.ahead).astype(np.uint8)
    lowest = run.doc.min()
    columns = (run.doc - lowest, *run[1:-2], shared)
    planes = [column.view(np.uint8).reshape(len(column), -1).T for column in columns]
    numbers = (
        np.array([len(shared), lowest]).tobytes() + np.concatenate(planes).tobytes()
    )
    in_ahead, in_behind = _encoded_cell_masks(shared, run.nearest, run.farthest, shape)
    letters = np.concatenate(
        (run.ahead.ravel()[in_ahead], run.behind.ravel()[in_behind])
    )
    return _compress(numbers), _compress(letters)


def merge_encoded_runs(
    pieces: Sequence[tuple[bytes, bytes]], shape: WindowParams
) -> Suffixes:
    """One sorted run from front-coded ones, using the common prefixes that came with them."""
    runs, shared = zip(*(_unpack_run(*piece, shape) for piece in pieces))
    suffixes = concat_suffixes(runs)
    bounds = sizes_to_offsets(list(map(len, shared)))
    shared = np.concatenate(shared)
    rows = np.arange(len(shared))
    for column in range(shape.window):
        rows = rows[shared[rows] > column]
        source = np.maximum.accumulate(np.where(shared[rows - 1] > column, 0, rows - 1))
        suffixes.ahead[:, column][rows] = suffixes.ahead[:, column][source]
    words = suffixes.ahead.view(">u8").astype(np.uint64)
    return suffixes.take(merge_sorted_runs(words, shared // _WORD_BYTES, bounds))


def find_repeats(run: Suffixes, shape: WindowParams) -> tuple[Spans, np.ndarray]:
    """The bytes of a sorted run's windows that a lesser document in the run has too.

    Also the rows that still matter: those with a window that is the first of its kind so far.
    """
    ahead_shared = _common_prefix_lengths(run.ahead)
    groups = np.append(np.flatnonzero(ahead_shared < shape.seed), len(ahead_shared))
    least, most = (
        pick.reduceat(run.doc, groups[:-1]) for pick in (np.minimum, np.maximum)
    )
    rows = np.flatnonzero(np.repeat(least < most, np.diff(groups)))
    ahead_shared = ahead_shared[rows]

    # Two windows are equal if their suffixes agree far enough in both directions.
    group = np.cumsum(ahead_shared < shape.seed).astype(">u8")
    backwards = np.hstack(
        (group.view(np.uint8).reshape(-1, _WORD_BYTES), run.behind.take(rows, axis=0))
    )
    order = _argsort_rows(backwards)
    behind_shared = _common_prefix_lengths(backwards.take(order, axis=0)) - _WORD_BYTES
    rows = rows[order]
    doc = run.doc[rows]
    nearest = run.nearest[rows]
    farthest = run.farthest[rows]
    low, high, n_repeated = np.zeros((3, len(rows)), np.int32)
    for offset in range(shape.reach + 1):
        live = np.flatnonzero((nearest <= offset) & (offset <= farthest))
        before = np.cumsum(behind_shared < offset)[live]
        after = np.cumsum(ahead_shared < shape.window - offset)[order[live]]
        kinds = before * (len(rows) + 1) + after
        by_kind = np.argsort(kinds, kind="stable")
        live = live[by_kind]
        edges = find_run_offsets(kinds[by_kind])
        holders = doc[live]
        later = live[
            holders
            > np.repeat(np.minimum.reduceat(holders, edges[:-1]), np.diff(edges))
        ]
        low[later[n_repeated[later] == 0]] = offset
        high[later] = offset
        n_repeated[later] += 1

    found = n_repeated > 0
    position = run.position[rows[found]]
    extent = run.extent[rows[found]]
    spans = Spans(
        doc[found],
        position - high[found],
        position - low[found] + shape.window + extent,
    )
    return spans, np.delete(
        np.arange(len(run.doc)), rows[n_repeated > farthest - nearest]
    )


def merge_spans(spans: Spans) -> Spans:
    """The maximal runs of bytes that the spans cover, by document and position."""
    docs, number = np.unique(spans.doc, return_inverse=True)
    # Starts and ends can be sorted apart: a run ends where an end lies before the next start.
    starts, ends = (np.sort(number << 32 | edge) for edge in (spans.start, spans.end))
    is_gap = starts[1:] > ends[:-1]
    starts = np.append(starts[:1], starts[1:][is_gap])
    ends = np.append(ends[:-1][is_gap], ends[-1:])
    return Spans(docs[starts >> 32], starts.astype(np.int32), ends.astype(np.int32))


def _padded_width(width: int) -> int:
    return -(-width // _WORD_BYTES) * _WORD_BYTES


def _prefix_mask(lengths: np.ndarray, width: int) -> np.ndarray:
    """A mask of the first ``lengths`` cells of each row, in a matrix padded to whole words."""
    return np.tri(_padded_width(width) + 1, _padded_width(width), -1, bool).take(
        lengths, axis=0
    )


def _extract_padded_rows(
    text: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    """A matrix with a stretch of ``text`` in each row, padded with zeros to whole words."""
    size = _padded_width(width)
    stretches = np.ndarray(
        len(text) + 1, f"V{size}", np.pad(text, (0, size)), strides=(1,)
    )
    return stretches[starts].view(np.uint8).reshape(-1, size) * _prefix_mask(
        lengths, width
    ).view("u1")


def _argsort_rows(rows: np.ndarray) -> np.ndarray:
    """The stable order of a matrix's rows as byte strings."""
    return np.argsort(rows.view(f"S{rows.shape[1]}").ravel(), kind="stable")


def _common_prefix_lengths(rows: np.ndarray) -> np.ndarray:
    """How many leading bytes each row of a matrix shares with the row before it."""
    differs = np.ones((len(rows), rows.shape[1] + 1), bool)
    np.not_equal(rows[1:], rows[:-1], out=differs[1:, :-1])
    return differs.argmax(axis=1)


def _encoded_cell_masks(
    shared: np.ndarray, nearest: np.ndarray, farthest: np.ndarray, shape: WindowParams
) -> tuple:
    """Flat masks of the cells of ``ahead`` and ``behind`` that a front-coded run holds."""
    in_ahead = _prefix_mask(shape.window - nearest, shape.window) & ~_prefix_mask(
        shared, shape.window
    )
    return in_ahead.ravel(), _prefix_mask(farthest, shape.reach).ravel()


def _unpack_run(
    numbers: bytes, letters: bytes, shape: WindowParams
) -> tuple[Suffixes, np.ndarray]:
    """A front-coded run with the shared prefixes still blank, and their lengths."""
    numbers = _decompress(numbers)
    letters = _decompress(letters)
    n_rows, lowest = numbers[: 2 * _WORD_BYTES].view(np.int64)
    planes = numbers[2 * _WORD_BYTES :].reshape(-1, n_rows)
    columns = []
    for kind in map(np.dtype, _NUMERIC_DTYPES):
        columns.append(planes[: kind.itemsize].T.ravel().view(kind))
        planes = planes[kind.itemsize :]
    doc, position, extent, nearest, farthest, is_single, shared = columns
    texts = []
    for is_written in _encoded_cell_masks(shared, nearest, farthest, shape):
        cells = np.zeros(len(is_written), np.uint8)
        n_written = np.count_nonzero(is_written)
        cells[is_written], letters = letters[:n_written], letters[n_written:]
        texts.append(cells.reshape(n_rows, -1))
    return (
        Suffixes(doc + lowest, position, extent, nearest, farthest, is_single, *texts),
        shared,
    )


def _compress(data: bytes | np.ndarray) -> bytes:
    return len(data).to_bytes(_WORD_BYTES) + pa.Codec("zstd", 3).compress(
        data, asbytes=True
    )


def _decompress(data: bytes) -> np.ndarray:
    size = int.from_bytes(data[:_WORD_BYTES])
    return np.frombuffer(pa.decompress(data[_WORD_BYTES:], size, "zstd"), np.uint8)
