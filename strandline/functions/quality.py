"""Column expressions and Arrow UDFs for Phred quality scores.

Spark interprets array lambdas element by element, so conversions that process every score of
every read are vectorised over Arrow buffers instead, which is several times faster.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    arrow_udf,
    btrim,
    coalesce,
    lit,
    replace,
    to_json,
)
from pyspark.sql.types import (
    ArrayType,
    ByteType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from strandline.functions.buffers import flatten_strings, flatten_scores, row_sums

STANDARD_OFFSET = 33
LEGACY_OFFSET = 64
MAX_SCORE = ord("~") - STANDARD_OFFSET
HIGH_SCORE = 30

_TOTALS = ("n_scores", "score_sum", "n_high_scores")


@arrow_udf(ArrayType(ByteType()))
def decode_scores(text: pa.Array, offset: pa.Array) -> pa.Array:
    """Decode an ASCII quality string into Phred scores."""
    codes, bounds = flatten_strings(text)
    phred_offsets = np.repeat(
        offset.fill_null(0).to_numpy().astype(np.int8), np.diff(bounds)
    )
    return pa.ListArray.from_arrays(
        bounds, codes.view(np.int8) - phred_offsets, mask=text.is_null()
    )


@arrow_udf(StringType())
def encode_scores(scores: pa.Array) -> pa.Array:
    """Encode scores as a Phred+33 string. The encoding is lossless if ``is_encodable`` is true."""
    values, bounds = flatten_scores(scores)
    codes = values.fill_null(0).to_numpy().clip(0, MAX_SCORE) + np.int8(STANDARD_OFFSET)
    return pa.StringArray.from_buffers(
        len(scores), pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(codes)
    )


@arrow_udf(StructType([StructField(name, LongType()) for name in _TOTALS]))
def score_totals(scores: pa.Array) -> pa.Array:
    """Return the count and sum of a read's non-null scores, and the count at or above Q30."""
    values, bounds = flatten_scores(scores)
    not_null = values.is_valid().to_numpy(zero_copy_only=False)
    filled = values.fill_null(0).to_numpy()
    totals = [
        row_sums(array, bounds) for array in (not_null, filled, filled >= HIGH_SCORE)
    ]
    return pa.StructArray.from_arrays(totals, _TOTALS)


@arrow_udf(LongType())
def score_sum(scores: pa.Array) -> pa.Array:
    """Return the sum of a read's non-null scores, or 0 if there are none."""
    values, bounds = flatten_scores(scores)
    return pa.array(row_sums(values.fill_null(0).to_numpy(), bounds))


def quality_trim_span(scores: Column, min_score: int) -> Column:
    """Return the 0-based ``start`` and ``size`` of the span from the first to last passing score.

    A score passes if it is at least ``min_score``; nulls count as 0. If none pass, the size is 0.
    """

    @arrow_udf("start bigint, size bigint")
    def find_spans(read_scores: pa.Array) -> pa.Array:
        values, bounds = flatten_scores(read_scores)
        passing = np.append(
            np.flatnonzero(values.fill_null(0).to_numpy() >= min_score), len(values)
        )
        n_before = np.searchsorted(passing, bounds)
        first = passing[n_before[:-1]]
        last = passing[n_before[1:] - 1]
        spans = np.where(
            np.diff(n_before) > 0, (first - bounds[:-1], last - first + 1), 0
        )
        return pa.StructArray.from_arrays(list(spans), ["start", "size"])

    return find_spans(scores)


def is_encodable(scores: Column) -> Column:
    """Check whether every score is non-null and maps to a printable Phred+33 character."""
    # When the value is absent, array_contains returns null instead of false if any element is null.
    has_no_nulls = array_contains(scores, lit(-1).cast("tinyint")).isNotNull()
    in_range = (array_min(scores) >= 0) & (array_max(scores) <= MAX_SCORE)
    return has_no_nulls & coalesce(in_range, lit(True))


def format_scores(scores: Column, null_as: str = "null") -> Column:
    """Format scores as a comma-separated string for reports."""
    # to_json writes into a single buffer, whereas a cast would allocate a string for every score.
    joined = btrim(to_json(scores), lit("[]"))
    return joined if null_as == "null" else replace(joined, lit("null"), lit(null_as))
