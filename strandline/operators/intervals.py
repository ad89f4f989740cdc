"""Joins and unions of intervals along a sequence. Intervals are 0-based and half-open."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    stack,
)

from strandline.operators.skew import many_to_many_join, with_running_total

_BIN_BITS = 10
_N_SLOTS = 4096
_SECTION_BITS = 16

Bounds = tuple[str, str]


def section_index(position: str) -> Column:
    """Bucket positions into ranges that fit one window partition; see ``with_running_total``."""
    return shiftright(position, _SECTION_BITS)


def join_overlapping(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_bounds: Bounds,
    right_bounds: Bounds,
) -> DataFrame:
    """Join rows with equal ``keys`` whose intervals overlap or touch, returning each pair once.

    This is a binned range join, which avoids a cross join per key. Bins wrap around a fixed number
    of slots, which bounds how often an interval is replicated regardless of its length. Skewed
    bins are split across tasks.
    """

    def explode_slots(df: DataFrame, bounds: Bounds) -> DataFrame:
        first_bin = shiftright(least(*bounds), _BIN_BITS)
        last_bin = least(
            shiftright(greatest(*bounds), _BIN_BITS), first_bin + _N_SLOTS - 1
        )
        binned = df.withColumn("_slot", explode(sequence(first_bin, last_bin)))
        return binned.withColumn("_slot", pmod("_slot", lit(_N_SLOTS)))

    overlap_start = greatest(least(*left_bounds), least(*right_bounds))
    overlap_end = least(greatest(*left_bounds), greatest(*right_bounds))
    first_overlap_slot = pmod(shiftright(overlap_start, _BIN_BITS), lit(_N_SLOTS))
    join_inputs = explode_slots(left, left_bounds), explode_slots(right, right_bounds)
    return (
        many_to_many_join(*join_inputs, [*keys, "_slot"])
        .where((overlap_start <= overlap_end) & (col("_slot") == first_overlap_slot))
        .drop("_slot")
    )


def join_contained(
    outer: DataFrame,
    inner: DataFrame,
    keys: Sequence[str],
    outer_bounds: Bounds,
    inner_bounds: Bounds,
) -> DataFrame:
    """Join each ``outer`` row to the ``inner`` rows whose intervals it fully contains."""
    pairs = join_overlapping(outer, inner, keys, outer_bounds, inner_bounds)
    return pairs.where(
        (col(outer_bounds[0]) <= col(inner_bounds[0]))
        & (col(outer_bounds[1]) >= col(inner_bounds[1]))
    )


def count_contained(
    outer: DataFrame,
    inner: DataFrame,
    keys: Sequence[str],
    outer_bounds: Bounds,
    inner_bounds: Bounds,
) -> DataFrame:
    """Return each ``outer`` interval with the ``count`` of its matches in ``join_contained``.

    Uses inclusion-exclusion to avoid generating those pairs: the inner intervals that end at or
    before the outer end, minus those that start before the outer start, plus the few that extend
    past both ends.
    """
    (start, end), (inner_start, inner_end) = (
        map(col, bounds) for bounds in (outer_bounds, inner_bounds)
    )

    def to_events(
        df: DataFrame, plus_position: Column, minus_position: Column, is_inner: int
    ) -> DataFrame:
        endpoints = stack(lit(2), lit(1), plus_position, lit(-1), minus_position).alias(
            "sign", "position"
        )
        return df.select("*", endpoints, lit(is_inner).alias("is_inner"))

    events = to_events(outer, end, start, 0).unionByName(
        to_events(inner, inner_end, inner_start + 1, 1).drop(*inner_bounds),
        allowMissingColumns=True,
    )
    order_by = ["position", desc("is_inner")]
    is_inner = col("is_inner")
    running_counts = with_running_total(
        events, [*keys, "sign"], order_by, section_index("position"), is_inner, "n"
    )
    endpoint_terms = running_counts.where(is_inner == 0).select(
        *keys, *outer_bounds, col("sign") * col("n")
    )
    outer_starts = outer.withColumn("_opening", least(start, end))
    candidates = join_overlapping(
        outer_starts, inner, keys, ("_opening", outer_bounds[0]), inner_bounds
    )
    spanning = candidates.where((inner_start < start) & (inner_end > end))
    terms = spanning.select(*keys, *outer_bounds, lit(1).alias("term")).union(
        endpoint_terms
    )
    return terms.groupBy(*keys, *outer_bounds).agg(F.sum("term").alias("count"))


def count_covered_bases(
    intervals: DataFrame, keys: Sequence[str], bounds: Bounds
) -> DataFrame:
    """Count the positions covered by at least one interval, for each group with any coverage.

    Intervals are converted to depth deltas and pre-aggregated by position before the shuffle, so
    even a very deep pileup of identical intervals reduces to two rows.
    """
    start, end = map(col, bounds)
    endpoints = stack(lit(2), start, lit(1), end, lit(-1)).alias("position", "change")
    depth_changes = (
        intervals.where(start < end)
        .select(*keys, endpoints)
        .groupBy(*keys, "position")
        .agg(F.sum("change").alias("change"))
    )
    position = col("position")
    change = col("change")
    depth = col("depth")
    depths = with_running_total(
        depth_changes, keys, ["position"], section_index("position"), change, "depth"
    )
    # A covered region ends where the depth drops to zero and starts where it rises from zero.
    sign = (depth == 0).cast("int") - (depth == change).cast("int")
    return depths.groupBy(*keys).agg(F.sum(position * sign).alias("covered_bases"))
