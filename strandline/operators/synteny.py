"""Find synteny blocks: runs of genes shared by two gene clusters, in the same or reverse order.

A gene is a CDS that contains a domain, and two genes match if their domain sets are equal. The
search uses seed-and-extend: feature tables are joined only on seeds (runs of the minimum length),
and each maximal block is extended once, from the seed match that cannot be extended backwards.
A very common gene therefore produces no join matches on its own.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    get,
    lit,
    reverse,
    sequence,
    size,
    sort_array,
    stack,
    struct,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from strandline.functions import genbank
from strandline.functions.columns import bind, expand_struct_once
from strandline.operators.intervals import join_contained
from strandline.operators.skew import many_to_many_join, salted_join
from strandline.sources.genbank import region_path, split_features
from strandline.workspace import materialize, assign_unique_ids, stores_result

_BOUNDS = ("feature_start", "feature_end")
_TABLE_KEY = ("path", "table_index")


@stores_result
def synteny_blocks(files: DataFrame, min_genes: int = 3) -> DataFrame:
    """Find the maximal runs of at least ``min_genes`` matching genes between pairs of region files.

    ``path_a`` is the path that sorts first. ``index_a`` is the feature index of the block's first
    gene in ``path_a``, and ``index_b`` is that of the matching gene in ``path_b``. ``direction`` is
    -1 if the block is reversed in ``path_b``. ``n_oriented`` counts the gene pairs whose strand
    product equals ``direction``.
    """
    gene_orders = assign_unique_ids(
        _explode_directions(_extract_gene_orders(files)), "reading"
    )
    seeds = _extract_seeds(gene_orders, min_genes)
    matches = many_to_many_join(
        _add_side_suffix(seeds.where("direction = 1"), "a"),
        _add_side_suffix(seeds, "b"),
        ["seed"],
    )
    can_extend_back = coalesce(col("before_a") == col("before_b"), lit(False))
    starts = matches.where((col("path_a") < col("path_b")) & ~can_extend_back)
    blocks = starts = materialize(
        starts.drop("seed", "before_a", "before_b"), "block-starts"
    )
    for side in "ab":
        genes = _add_side_suffix(gene_orders.select("reading", "genes"), side)
        blocks = salted_join(blocks, genes, [f"reading_{side}"], probe=starts)
    suffix_a, suffix_b = (
        F.slice(f"genes_{side}", col(f"at_{side}") + 1, size(f"genes_{side}"))
        for side in "ab"
    )
    return blocks.select(
        "path_a",
        "path_b",
        *(
            col(f"genes_{s}")[col(f"at_{s}")].feature_index.alias(f"index_{s}")
            for s in "ab"
        ),
        col("direction_b").alias("direction"),
        expand_struct_once(
            bind(zip_with(suffix_a, suffix_b, _compare_genes), _matching_prefix_stats)
        ),
    ).where(col("n_genes") >= min_genes)


def _extract_gene_orders(files: DataFrame) -> DataFrame:
    """Collect the ordered ``genes`` of each feature table.

    Each array is bounded by the size of its source file, which already fits in a single value.
    """
    kind, feature = col("kind"), col("feature")
    parts = genbank.location_parts(col("location"))
    strand = get(F.filter(parts, lambda part: part.bounds.end.isNotNull()), 0).strand
    domains = try_element_at(genbank.parse_qualifiers(feature), lit("domain_id"))
    features = split_features(files).withColumn("kind", genbank.feature_type(feature))
    features = features.where(
        col("reason").isNull() & kind.isin("CDS", "domain")
    ).select(
        region_path().alias("path"),
        "table_index",
        "feature_index",
        *_BOUNDS,
        when(kind == "CDS", strand).alias("strand"),
        when(kind == "domain", domains).alias("domains"),
    )
    features = materialize(features, "genes-and-domains")
    hit_bounds = ("hit_start", "hit_end")
    genes = features.where(col("strand").isNotNull()).drop("domains")
    hits = features.select(*_TABLE_KEY, *_BOUNDS, explode("domains")).toDF(
        *_TABLE_KEY, *hit_bounds, "domain"
    )
    gene = struct("feature_start", "feature_index", "strand", "domains")
    return (
        join_contained(genes, hits, _TABLE_KEY, _BOUNDS, hit_bounds)
        .groupBy(*genes.columns)
        .agg(sort_array(collect_set("domain")).alias("domains"))
        .groupBy(*_TABLE_KEY)
        .agg(sort_array(collect_list(gene)).alias("genes"))
    )


def _explode_directions(gene_orders: DataFrame) -> DataFrame:
    both_directions = stack(lit(2), lit(1), "genes", lit(-1), reverse("genes"))
    return gene_orders.select("path", both_directions.alias("direction", "genes"))


def _extract_seeds(gene_orders: DataFrame, seed_length: int) -> DataFrame:
    offset = col("at")
    max_offset = size("genes") - seed_length
    windows = gene_orders.where(max_offset >= 0).withColumn(
        "at", explode(sequence(lit(0), max_offset))
    )
    seed = xxhash64(F.slice("genes", offset + 1, seed_length).domains).alias("seed")
    previous_domains = get("genes", offset - 1).domains.alias("before")
    return windows.select(
        seed, "reading", "path", "direction", offset, previous_domains
    )


def _add_side_suffix(df: DataFrame, side: str) -> DataFrame:
    return df.toDF(
        *(name if name == "seed" else f"{name}_{side}" for name in df.columns)
    )


def _compare_genes(ours: Column, theirs: Column) -> Column:
    is_oriented = ours.strand * theirs.strand == col("direction_b")
    is_match = ours.domains.eqNullSafe(theirs.domains)
    return struct(is_match.alias("is_match"), is_oriented.alias("is_oriented"))


def _matching_prefix_stats(pairs: Column) -> Column:
    n_genes = array_position(array_append(pairs.is_match, False), False) - 1
    oriented_pairs = F.filter(
        F.slice(pairs, 1, n_genes.cast("int")), lambda pair: pair.is_oriented
    )
    return struct(
        n_genes.alias("n_genes"),
        size(oriented_pairs).cast("bigint").alias("n_oriented"),
    )
