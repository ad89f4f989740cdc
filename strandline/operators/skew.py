"""Skew-resistant joins, running totals and rankings for tables with hot keys.

Adaptive Query Execution (AQE) splits a skewed join only if both sides come directly from a shuffle,
and it never splits a window. These operators cover the remaining cases. All results are exact.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from strandline.operators.layout import get_parallelism, fan_out
from strandline.workspace import materialize, materialize_with_count, release

ROWS_PER_BLOCK = 500
_SHARES_PER_TASK = 4
_SALTS_PER_SHARE = 4
_SAMPLE_FRACTION = 0.02
_MIN_SAMPLE_COUNT = 4

Order = Sequence[str | Column]


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    probe: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to ``lookup``, salting hot keys to distribute their rows across tasks.

    Hot keys are detected in one extra pass over ``rows``, or over ``probe``, a cheaper table with
    the same keys. Detection affects only partitioning, never the join result. ``how`` must be inner,
    left, left_semi or left_anti.
    """
    plain_join = rows.join(lookup, list(keys), how)
    hot_keys = (
        _find_hot_keys(rows if probe is None else probe, keys)
        if _is_shuffle_join(plain_join)
        else None
    )
    if hot_keys is None:
        return plain_join
    n_salts = coalesce("_salts", lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = df.withColumn("_key", xxhash64(*keys)).join(
            broadcast(hot_keys), "_key", "left"
        )
        return with_salt_counts.withColumn("_salt", salt).drop("_key", "_salts")

    salted_rows = with_salt(rows, pmod(xxhash64(*rows.columns), n_salts))
    replicated_lookup = with_salt(lookup, explode(sequence(lit(0), n_salts - 1)))
    return salted_rows.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def _is_shuffle_join(joined: DataFrame) -> bool:
    """Return whether Spark plans a shuffle join. Key skew does not affect a broadcast join."""
    node = joined._jdf.queryExecution().sparkPlan()
    while node.nodeName() == "Project":
        node = node.child()
    return node.nodeName() != "BroadcastHashJoin"


def _find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the hash and salt count of each hot key in a sample, or None if there are none.

    A key is hot if it has more than a quarter of the average rows per task. That allows at most
    four hot keys per task, so the result is safe to broadcast.
    """
    sampled_keys = rows.select(xxhash64(*keys).alias("_key")).sample(
        _SAMPLE_FRACTION, seed=1
    )
    counts = sampled_keys.groupBy("_key").count()
    n_shares = _SHARES_PER_TASK * get_parallelism(rows.sparkSession)
    threshold = greatest(
        counts.agg(F.sum("count")).scalar() / n_shares, lit(_MIN_SAMPLE_COUNT)
    )
    # Salted keys are hash-partitioned, so use several salts per share of rows to balance the tasks.
    n_salts = ceil(_SALTS_PER_SHARE * col("count") / threshold).alias("_salts")
    hot_keys = counts.where(col("count") > threshold).select("_key", n_salts).toArrow()
    return rows.sparkSession.createDataFrame(hot_keys) if hot_keys.num_rows else None


def many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join on keys that can have many rows on both sides.

    The cost of a key is the product of its row counts, which byte-size statistics do not capture.
    Both sides of each hot key are therefore split into blocks, and each pair of blocks is joined
    independently.
    """
    tagged_keys = left.select(*keys, lit(1).alias("_is_left")).union(
        right.select(*keys, lit(0))
    )
    key_counts = tagged_keys.groupBy(*keys).agg(
        F.sum("_is_left").alias("_n_left"), F.sum(1 - col("_is_left")).alias("_n_right")
    )
    n_left, n_right = (
        greatest(count_col, lit(1)) for count_col in ("_n_left", "_n_right")
    )
    is_hot = greatest(n_left, n_right) > ROWS_PER_BLOCK
    hot_keys, n_hot_keys = materialize_with_count(
        key_counts.where(is_hot), "crowded-keys"
    )
    if not n_hot_keys:
        release(hot_keys)
        return left.join(right, list(keys))

    def with_block_ids(
        df: DataFrame,
        block_col: str,
        size: Column,
        other_block_col: str,
        other_size: Column,
    ):
        return (
            salted_join(df, hot_keys, keys, "left")
            .withColumn(block_col, assign_block(struct(*df.columns), size))
            .withColumn(other_block_col, explode_blocks(other_size))
            .drop("_n_left", "_n_right")
        )

    return join_with_full_parallelism(
        with_block_ids(left, "_left_block", n_left, "_right_block", n_right),
        with_block_ids(right, "_right_block", n_right, "_left_block", n_left),
        [*keys, "_left_block", "_right_block"],
    ).drop("_left_block", "_right_block")


def join_with_full_parallelism(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join bounded-size blocks without letting Spark coalesce small inputs into one task."""
    return fan_out(left, *keys).join(fan_out(right, *keys).hint("merge"), list(keys))


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row. Unlike a window, this does not need a group in one task."""
    return salted_join(rows, rows.groupBy(*keys).agg(*aggregates), keys)


def _n_blocks(group_size: Column) -> Column:
    return ceil(group_size / ROWS_PER_BLOCK)


def assign_block(member: str | Column, group_size: Column) -> Column:
    """Hash a group member to one of its group's blocks and return the block ID.

    Use with ``explode_blocks`` on the other side of a join to split a many-to-many match on one key
    into blocks of bounded size.
    """
    return pmod(xxhash64(member), _n_blocks(group_size))


def explode_blocks(group_size: Column) -> Column:
    """Generate one row per block ID of a group; see ``assign_block``."""
    return explode(sequence(lit(0), _n_blocks(group_size) - 1))


def with_running_total(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    bucket: Column,
    value: Column,
    name: str,
) -> DataFrame:
    """Add the cumulative sum of ``value`` within each group, including the current row.

    ``bucket`` must be non-decreasing in ``order``. Each bucket is summed in its own window
    partition, so the group-level window processes only one subtotal per bucket.
    """
    rows = rows.withColumn("_section", bucket)
    group_window = Window.partitionBy(*keys).orderBy("_section")
    preceding_buckets = group_window.rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        rows.groupBy(*keys, "_section")
        .agg(F.sum(value).alias("_subtotal"))
        .select(
            *keys,
            "_section",
            F.sum("_subtotal").over(preceding_buckets).alias("_carried")
        )
        .where(col("_carried") != 0)
    )
    bucket_window = Window.partitionBy(*keys, "_section").orderBy(*order)
    running_sum = F.sum(value).over(
        bucket_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        rows.join(offsets, [*keys, "_section"], "left")
        .withColumn(name, running_sum + zeroifnull("_carried"))
        .drop("_section", "_carried")
    )


def with_range_partitioned_running_total(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column, name: str
) -> DataFrame:
    """Like ``with_running_total``, for orderings with no natural buckets. ``keys`` may be empty.

    Range partitions serve as buckets. They are materialized because their bounds vary between runs.
    """
    partitioned = rows.repartitionByRange(*keys, *order).withColumn(
        "_range", spark_partition_id()
    )
    materialized = materialize(partitioned, name)
    return with_running_total(
        materialized, keys, order, col("_range"), value, name
    ).drop("_range")


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Add a 1-based row number within each group. Scales to groups of any size."""
    return with_range_partitioned_running_total(rows, keys, order, lit(1), name)


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: Order, n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group with a 1-based ``rank``.

    Each group is first salted, with one salt per task, and reduced to the top ``n`` rows per salt.
    """

    def take_top_n(candidates: DataFrame, *partition_cols: str | Column) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*partition_cols).orderBy(*order))
        return candidates.withColumn("rank", rank).where(col("rank") <= n)

    salt = pmod(xxhash64(*rows.columns), lit(get_parallelism(rows.sparkSession)))
    return take_top_n(take_top_n(rows, *keys, salt), *keys)
