"""Connected components of similar items, where any two members of a bucket may be linked.

A skewed bucket can hold a large fraction of all items, so its pairs are never enumerated. Members
are instead compared in *tiles* of bounded load, in two passes:

1. Each oversized bucket is hash-partitioned into small tiles twice, with different seeds. This
   takes linear work and merges most of a group of near-duplicates into one component.
2. Links within a component are redundant, so only the members outside a bucket's largest
   component still need to be compared with all others. This is done block by block.

No link that could merge two components is missed.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from strandline.operators.components import (
    connected_components,
    merge_components,
    with_component,
)
from strandline.operators.skew import salted_join
from strandline.workspace import materialize, materialize_with_count, stores_result


@stores_result
def linked_groups(
    members: DataFrame,
    links_in_tiles: Callable[[DataFrame], DataFrame],
    first_load: int,
    block_load: int,
    quick_links: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Label linked items in the same way as ``connected_components``.

    ``members`` has ``bucket``, ``node`` and a positive ``load``, and should be cheap to read.
    ``links_in_tiles`` receives those rows with ``tile`` and ``component`` added. It returns two
    columns of component ids, with enough edges to connect all components that have linked nodes in
    the same tile. The load per tile is about ``first_load`` in the first pass and twice
    ``block_load`` in the second.

    If given, ``quick_links`` replaces ``links_in_tiles`` in the first pass and may omit links. The
    second pass then covers all buckets rather than only the oversized ones. In that pass, a tile
    has two blocks, one of which is flagged ``is_lower``. Pairs within a block only need comparing
    in the one tile where it is flagged ``is_home``. ``core`` is the bucket's largest component and
    ``core_load`` is its load; the core is never in a lower block.
    """
    tile_counts = members.groupBy("bucket").agg(
        ceil(F.sum("load") / first_load).alias("n_tiles")
    )
    oversized, n_oversized = materialize_with_count(
        tile_counts.where(col("n_tiles") > 1), "crowded-buckets"
    )
    with_tile_counts = salted_join(members, oversized, ["bucket"], "left")
    labels = connected_components(
        (quick_links or links_in_tiles)(_assign_initial_tiles(with_tile_counts))
    )
    if not (n_oversized or quick_links):
        return labels
    pending = (
        members
        if quick_links
        else with_tile_counts.dropna(subset="n_tiles").drop("n_tiles")
    )
    pending = materialize(with_component(pending, "node", labels), "members")
    blocks, n_unresolved = materialize_with_count(
        _blocks(pending, block_load), "divided-buckets"
    )
    if not n_unresolved:
        return labels
    return merge_components(
        labels, links_in_tiles(_assign_block_pair_tiles(pending, blocks))
    )


def _hash_slot(n_slots_col: str, *seed: Column) -> Column:
    return pmod(xxhash64("node", "bucket", *seed), col(n_slots_col))


def _assign_initial_tiles(members: DataFrame) -> DataFrame:
    tile_ids = [
        xxhash64("bucket", seed, _hash_slot("n_tiles", seed))
        for seed in map(lit, (0, 1))
    ]
    tiles = when(col("n_tiles").isNull(), array("bucket")).otherwise(array(*tile_ids))
    tiled = members.withColumn("tile", explode(tiles)).drop("n_tiles")
    return tiled.withColumn("component", col("node"))


def _blocks(members: DataFrame, block_load: int) -> DataFrame:
    """Return each multi-component bucket's core and the block counts inside and outside it."""
    component_loads = members.groupBy("bucket", "component").agg(
        F.sum("load").alias("load")
    )
    buckets = component_loads.groupBy("bucket").agg(
        F.max(struct("load", "component")).alias("largest"),
        F.sum("load").alias("total"),
    )
    return buckets.select(
        "bucket",
        col("largest.component").alias("core"),
        col("largest.load").alias("core_load"),
        ceil(col("largest.load") / block_load).alias("n_inside"),
        ceil((col("total") - col("largest.load")) / block_load).alias("n_outside"),
    ).where(col("n_outside") > 0)


def _assign_block_pair_tiles(members: DataFrame, blocks: DataFrame) -> DataFrame:
    """Assign a tile to each pair of blocks in a bucket, unless both are in its core."""
    is_inside = col("component") == col("core")
    n_outside = col("n_outside")
    block_id = when(is_inside, n_outside + _hash_slot("n_inside")).otherwise(
        _hash_slot("n_outside")
    )
    n_candidate_blocks = when(is_inside, n_outside).otherwise(
        n_outside + col("n_inside")
    )
    tile = xxhash64("bucket", least("own", "other"), greatest("own", "other"))
    is_lower = (col("own") < col("other")).alias("is_lower")
    is_home = (col("own") + 1 == col("other")).alias("is_home")
    return (
        salted_join(members, blocks, ["bucket"])
        .withColumn("own", block_id)
        .withColumn("other", explode(sequence(lit(0), n_candidate_blocks - 1)))
        .where(col("own") != col("other"))
        .select(
            *members.columns, tile.alias("tile"), is_lower, is_home, "core", "core_load"
        )
    )
