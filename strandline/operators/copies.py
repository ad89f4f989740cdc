"""Deduplicate rows so that expensive work runs only once per distinct value."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    xxhash64,
)

from strandline.operators.layout import fan_out
from strandline.operators.sieve import apply_bloom_filter
from strandline.operators.skew import explode_blocks, assign_block, salted_join
from strandline.workspace import materialize, assign_unique_ids


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], key_source: DataFrame | None = None
) -> DataFrame:
    """Keep one row per key, assuming rows with the same key are identical and most keys are unique.

    Only the keys are counted; pass ``key_source`` if it is cheaper to scan than ``df``. Only rows
    whose key may be duplicated are shuffled; the rest stay in the task that read them.
    """
    unique_rows, possible_duplicates = split_by_key_uniqueness(df, keys, key_source)
    return unique_rows.unionByName(possible_duplicates.dropDuplicates(list(keys)))


def split_by_key_uniqueness(
    df: DataFrame, keys: Sequence[str], key_source: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those with a guaranteed unique key and the rest, shuffling only key hashes."""
    key_hash = xxhash64(*keys)
    counts = (df if key_source is None else key_source).groupBy(key_hash).count()
    duplicate_hashes = counts.where(col("count") > 1).drop("count")
    return apply_bloom_filter(
        df, key_hash, duplicate_hashes, "left_anti"
    ), apply_bloom_filter(df, key_hash, duplicate_hashes)


class ContentGroups(NamedTuple):
    """``distinct`` has one row per content value; ``members`` has every row's remaining columns.

    Both include ``content_id`` and ``n_copies``.
    """

    distinct: DataFrame
    members: DataFrame


def group_by_content(df: DataFrame, content_col: str) -> ContentGroups:
    """Group rows by the value of the non-null column ``content_col``."""
    df = materialize(df, content_col)
    distinct = assign_unique_ids(
        df.groupBy(content_col).agg(count("*").alias("n_copies")), "content_id"
    )
    return ContentGroups(
        distinct, salted_join(df, distinct, [content_col]).drop(content_col)
    )


def expand_to_member_pairs(
    content_pairs: DataFrame, groups: ContentGroups, member_col: str
) -> DataFrame:
    """Expand pairs of content groups into pairs of their members.

    The ``id_a`` and ``id_b`` columns of ``content_pairs`` are replaced by ``member_a`` and
    ``member_b``, in byte order. A group paired with itself yields the pairs among its own members.
    Large groups are split into blocks that are expanded in separate tasks.
    """
    n_copies = col("n_copies")
    pairs = content_pairs
    for side in "ab":
        content_id = col("content_id").alias(f"id_{side}")
        blocks = groups.distinct.select(
            content_id, explode_blocks(n_copies).alias(f"block_{side}")
        )
        pairs = pairs.join(blocks, f"id_{side}")
    members_by_block = groups.members.groupBy(
        "content_id", assign_block(member_col, n_copies)
    ).agg(collect_list(member_col))
    for side in "ab":
        join_keys = [f"id_{side}", f"block_{side}"]
        pairs = pairs.join(
            members_by_block.toDF(*join_keys, f"members_{side}"), join_keys
        )

    a, b = col("a"), col("b")
    return (
        fan_out(pairs, "id_a", "block_a", "id_b", "block_b")
        .withColumn("a", explode("members_a"))
        .withColumn("b", explode("members_b"))
        .where((col("id_a") != col("id_b")) | (a < b))
        .select(
            least(a, b).alias("member_a"),
            greatest(a, b).alias("member_b"),
            *content_pairs.drop("id_a", "id_b").columns,
        )
    )
