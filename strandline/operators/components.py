"""Connected components of large graphs, by graph contraction using only joins and aggregations.

Each iteration merges the nodes that have the same minimum neighbour. This collapses stars and
cliques immediately, but not a path with increasing ids. An iteration that fails to halve the edge
count is therefore followed by one that orders nodes by hash, which removes a constant fraction of
the nodes of any graph (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from strandline.operators.skew import salted_join, with_group_aggregates
from strandline.workspace import (
    materialize,
    materialize_with_count,
    release,
    stores_result,
)


@stores_result
def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of an edge list given as two columns of non-null ids of any orderable type.

    Returns ``node`` and ``component``, the minimum id reachable from that node. A node that is
    absent from the result is its own label.
    """
    edges, n_edges = _deduplicate_edges(edges.toDF("a", "b"))
    leader_maps, use_hash = [], False
    while n_edges:
        leader_maps.append(
            _elect_leaders_by_min_hash(edges, len(leader_maps))
            if use_hash
            else _elect_leaders_by_min_id(edges)
        )
        contracted, n_remaining = _deduplicate_edges(
            _contract_edges(edges, leader_maps[-1])
        )
        release(edges)
        use_hash = not use_hash and 2 * n_remaining > n_edges
        edges, n_edges = contracted, n_remaining
    is_non_root = col("node") != col("component")
    labels = (
        (leader_maps.pop() if leader_maps else edges)
        .toDF("node", "component")
        .where(is_non_root)
    )
    for leaders in reversed(leader_maps):
        propagated = with_component(leaders, "leader", labels).select(
            "node", "component"
        )
        labels, previous_labels = (
            materialize(propagated.where(is_non_root), "labels"),
            labels,
        )
        release(leaders, previous_labels)
    return labels


def with_component(df: DataFrame, node_col: str, labels: DataFrame) -> DataFrame:
    """Add a ``component`` column with the label of the node id in ``node_col``."""
    joined = salted_join(df, labels.toDF(node_col, "_label"), [node_col], "left")
    return joined.withColumn("component", coalesce("_label", node_col)).drop("_label")


def merge_components(labels: DataFrame, component_edges: DataFrame) -> DataFrame:
    """Return the updated labels after merging the components joined by ``component_edges``."""
    component_labels = connected_components(component_edges)
    relabelled = with_component(labels.toDF("node", "part"), "part", component_labels)
    return relabelled.select("node", "component").union(component_labels)


def _deduplicate_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct edges, oriented so that ``a > b`` (no self-loops), and their count."""
    oriented = edges.select(greatest("a", "b").alias("a"), least("a", "b").alias("b"))
    return materialize_with_count(
        oriented.where(col("a") != col("b")).distinct(), "edges"
    )


def _elect_leaders_by_min_id(edges: DataFrame) -> DataFrame:
    candidates = edges.select(explode(array("a", "b")).alias("node"), "b")
    return materialize(
        candidates.groupBy("node").agg(F.min("b").alias("leader")), "leaders"
    )


def _elect_leaders_by_min_hash(edges: DataFrame, seed: int) -> DataFrame:
    """Group nodes by the minimum hash in their neighbourhood; the leader is the group's minimum id."""
    min_hash = least(*(xxhash64(endpoint, lit(seed)) for endpoint in ("a", "b")))
    min_hash_node = when(xxhash64("a", lit(seed)) == min_hash, col("a")).otherwise(
        col("b")
    )
    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        min_hash_node.alias("offer"),
        min_hash.alias("rank"),
    )
    best_candidates = candidates.groupBy("node").agg(
        min_by("offer", "rank").alias("offer")
    )
    with_leader = with_group_aggregates(
        best_candidates, ["offer"], F.min("node").alias("leader")
    )
    return materialize(with_leader.select("node", "leader"), "leaders")


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    with_leader_b = salted_join(edges, leaders.toDF("b", "leader_b"), ["b"])
    with_both_leaders = salted_join(
        with_leader_b, leaders.toDF("a", "leader_a"), ["a"], probe=edges
    )
    return with_both_leaders.select("leader_a", "leader_b").toDF("a", "b")
