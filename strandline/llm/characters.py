"""Flat NumPy representations of text, for vectorised character-level processing within a task."""

from collections.abc import Callable, Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

CHUNK_BYTES = 1 << 20

_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


def make_text_udf(
    func: Callable[[pa.Array], Sequence],
    return_ddl: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Column], Column]:
    """Build an Arrow UDF from ``func``, which maps an array of non-null texts to one value each.

    ``func`` receives texts of similar length in chunks of about ``chunk_bytes``, so its arrays
    stay small regardless of Spark's batch size.
    """
    result_type = DataType.fromDDL(return_ddl)
    arrow_type = to_arrow_type(result_type)

    def process_batch(texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        sizes = pc.binary_length(texts).to_numpy()
        order = np.argsort(sizes, kind="stable")
        results = [
            pa.array(func(texts.take(order[chunk])), arrow_type)
            for chunk in chunk_slices(sizes[order], chunk_bytes)
        ]
        return (
            pa.chunked_array(results, arrow_type)
            .combine_chunks()
            .take(np.argsort(order))
        )

    udf = arrow_udf(process_batch, result_type)
    return lambda text: udf(make_valid_utf8(text))


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most ``limit``; an oversized item gets its own."""
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        end = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, end)
        start = end


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each concatenated item, followed by the total size."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs (i, 0) through (i, counts[i] - 1) for each i, as two flat arrays."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return group_ids, np.arange(len(group_ids)) - sizes_to_offsets(counts)[group_ids]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective mixer to uint64 values, so every output bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(32))) * _MIX_MULTIPLIER
    return values ^ (values >> np.uint64(29))


class Characters:
    """The concatenated code points of a batch of texts, with a newline before and after each."""

    def __init__(self, texts: pa.Array):
        strings = texts.to_pylist()
        self.codes = np.frombuffer(
            "\n".join(["", *strings, ""]).encode("utf-32-le"), "<u4"
        )
        self.offsets = 1 + sizes_to_offsets([len(text) + 1 for text in strings])

    @classmethod
    def in_lower_case(cls, texts: pa.Array) -> "Characters":
        """Build from lowercased ``texts``. Code points map one-to-one, preserving positions."""
        return cls(pc.utf8_lower(texts))

    def where(self, predicate: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Evaluate a ``numpy.strings`` predicate, such as ``isalpha``, for each character."""
        alphabet = np.arange(self.codes.max() + 1, dtype="<u4").view("<U1")
        return predicate(alphabet).take(self.codes)

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the starts and ends of the runs in ``mask``, and per-text offsets into them."""
        boundaries = np.flatnonzero(mask[1:] != mask[:-1]) + 1
        starts, ends = boundaries.reshape(-1, 2).T.copy()
        return starts, ends, np.searchsorted(starts, self.offsets)

    def hashes(self, starts: np.ndarray, ends: np.ndarray, salt: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each span in constant time; each ``salt`` hashes differently."""
        prefix_sums, inverse_powers = self._polynomial
        raw_hashes = (
            prefix_sums.take(ends) - prefix_sums.take(starts)
        ) * inverse_powers.take(starts)
        return mix64(raw_hashes + np.uint64(salt << 48))

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        def compute_powers(base: int) -> np.ndarray:
            return np.cumprod(np.full(len(self.codes), base, np.uint64))

        prefix_sums = np.zeros(len(self.codes) + 1, np.uint64)
        np.cumsum(compute_powers(_HASH_BASE) * self.codes, out=prefix_sums[1:])
        return prefix_sums, compute_powers(pow(_HASH_BASE, -1, 1 << 64))
