"""Near-duplicate document detection using bottom-k MinHash sketches with a single hash function.

1. Sketch each document as its k smallest shingle hashes. Documents with identical shingle sets
   are collapsed into one node.
2. Generate candidates from an inverted index of sketch values, using prefix filtering: similar
   sketches share so many values that one must be among the rarest few of each, so only those are
   probed. As a result, boilerplate common to many documents does not generate candidates.
3. Compare candidates in size-bounded tiles, estimating similarity from the sketch of each pair's
   union. Full shingle sets are recomputed only for documents with a likely match.
4. Verify pairs by exact Jaccard similarity, then group them into connected components.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from strandline.functions.buffers import (
    groupby_batches,
    coalesce_batches,
    spanning_forest_edges,
)
from strandline.llm.characters import make_text_udf
from strandline.llm.corpus import join_texts
from strandline.llm.linking import linked_groups
from strandline.llm.sketches import (
    min_shared_values,
    pairwise_intersection_sizes,
    shingle_sets,
    union_sketch_counts,
)
from strandline.operators.components import with_component
from strandline.operators.layout import fan_out
from strandline.operators.sieve import apply_bloom_filter
from strandline.operators.skew import salted_join
from strandline.workspace import materialize, stores_result

# A document's load is its shingle count clamped to these bounds, so a tile fits 4 to 64 documents.
_LEAST_LOAD = 1 << 11
_MOST_LOAD = 1 << 15
_TILE_LOAD = 1 << 17


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and sketch parameters for near-duplicate detection.

    Two documents match if their sets of ``shingle_words``-word shingles have a Jaccard similarity
    of at least ``threshold``. Sketches of ``sketch_size`` values miss a pair exactly at the
    threshold with probability at most ``miss_chance``; they never cause false positives.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    sketch_size: int = 128
    miss_chance: float = 1e-9

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1
            and self.shingle_words > 0
            and 0 < self.sketch_size <= 512
        ):
            raise ValueError(
                "need a threshold in (0, 1], a word or more, and 1 to 512 values"
            )

    def needed(self, sample_size: int) -> int:
        """Return a high-probability lower bound on the overlap in a matching pair's union sample."""
        return min_shared_values(self.threshold, sample_size, self.miss_chance)

    def reached(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        """Check exact counts against the threshold, using integer arithmetic to avoid rounding."""
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        return intersection * ratio.denominator >= union * ratio.numerator


@stores_result
def near_duplicate_groups(
    docs: DataFrame, resemblance: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the document's connected component, and the document
    with that id is kept. Words are split on ASCII whitespace, and A-Z are lowercased. A text
    shorter than one shingle yields a single shingle of all its words. Null texts and texts without
    words have no shingles; these and rows with a null id match nothing and are always kept. Long
    texts are not truncated. Duplicate rows each get their document's result, other columns are
    dropped, and empty input gives empty output.
    """
    sketched = _compute_sketches(docs, resemblance)
    comparable = sketched.where(col("digest").isNotNull())
    representatives = comparable.groupBy("digest").agg(F.min("doc_id").alias("node"))
    representatives = materialize(representatives, "distinct-sets")
    sketches = comparable.select(col("doc_id").alias("node"), "n_shingles", "sketch")
    sketches = sketches.join(representatives, "node", "left_semi").dropDuplicates(
        ["node"]
    )
    sketches = materialize(sketches, "distinct-sketches")

    def find_edges(tiles: DataFrame) -> DataFrame:
        return _verify_candidates(
            _filter_candidates(tiles, sketches, resemblance), docs, resemblance
        )

    members = materialize(
        _build_candidate_buckets(sketches, resemblance), "neighbourhoods"
    )
    labels = linked_groups(members, find_edges, _TILE_LOAD, 2 * _TILE_LOAD)
    groups = with_component(representatives, "node", labels).select(
        "digest", "component"
    )
    assigned = salted_join(sketched.drop("sketch"), groups, ["digest"], "left")
    component_id = coalesce("component", "doc_id")
    is_kept = component_id.eqNullSafe(col("doc_id"))
    return assigned.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_kept.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, resemblance: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that ``near_duplicate_groups`` marks as kept, unchanged."""
    duplicates = near_duplicate_groups(docs, resemblance).where(~col("kept"))
    return docs.join(duplicates.select("doc_id"), "doc_id", "left_anti")


def _compute_sketches(docs: DataFrame, resemblance: SimilarityConfig) -> DataFrame:
    def summarise(shingles: np.ndarray) -> tuple:
        digest = blake2b(shingles, digest_size=16).digest() if len(shingles) else None
        return len(shingles), digest, shingles[: resemblance.sketch_size]

    sketch_udf = make_text_udf(
        lambda texts: list(
            map(summarise, shingle_sets(texts, resemblance.shingle_words))
        ),
        "struct<n_shingles: bigint, digest: binary, sketch: array<bigint>>",
    )
    summaries = docs.select(
        col("doc_id").cast("bigint"), sketch_udf(col("text")).alias("set")
    )
    digest = when(col("doc_id").isNotNull(), col("set.digest")).alias("digest")
    return materialize(
        summaries.select("doc_id", "set.n_shingles", digest, "set.sketch"), "sketches"
    )


def _build_candidate_buckets(
    sketches: DataFrame, resemblance: SimilarityConfig
) -> DataFrame:
    """Assign buckets so that every pair that could pass the sketch filter shares at least one.

    Posting lists with the same smallest document id are merged into one bucket, because
    near-duplicates co-occur in many lists.
    """
    postings = sketches.select("node", "n_shingles", explode("sketch").alias("value"))
    list_stats = postings.groupBy("value").agg(
        count("*").alias("size"), F.min("node").alias("head")
    )
    list_stats = materialize(list_stats.where(col("size") > 1), "inverted-lists")
    rarest_first = sort_array(collect_list(struct("size", "value", "head"))).alias(
        "lists"
    )
    prefiltered = apply_bloom_filter(
        postings, xxhash64("value"), list_stats.select(xxhash64("value"))
    )
    node_lists = (
        salted_join(prefiltered, list_stats, ["value"])
        .groupBy("node", "n_shingles")
        .agg(rarest_first)
    )

    size_bound = ceil(col("n_shingles") * resemblance.threshold - 1e-6)
    min_overlap = least(size_bound, lit(resemblance.needed(resemblance.sketch_size)))
    prefix_length = greatest(F.size("lists") - min_overlap + 1, lit(0)).cast("int")
    bucket_ids = array_distinct(F.slice("lists.head", 1, prefix_length))
    load = least(greatest("n_shingles", lit(_LEAST_LOAD)), lit(_MOST_LOAD))
    return node_lists.select(
        explode(bucket_ids).alias("bucket"), "node", load.alias("load")
    )


def _filter_candidates(
    tiles: DataFrame, sketches: DataFrame, resemblance: SimilarityConfig
) -> DataFrame:
    """Keep tile members whose sketch suggests a match with a member of another component."""
    k = resemblance.sketch_size
    min_overlap = np.array([resemblance.needed(size) for size in range(2 * k + 1)])

    def filter_tile(tile: pa.RecordBatch) -> pa.RecordBatch:
        tile_sketches = _to_numpy_arrays(tile["sketch"])
        overlap, sample_sizes = union_sketch_counts(tile_sketches, k)
        sizes = tile["n_shingles"].to_numpy()
        components = tile["component"].to_numpy()
        smaller = np.minimum.outer(sizes, sizes)
        larger = np.maximum.outer(sizes, sizes)
        passes_exact_check = resemblance.reached(overlap, sample_sizes)
        is_candidate = np.where(
            larger < k, passes_exact_check, overlap >= min_overlap[sample_sizes]
        )
        is_candidate &= resemblance.reached(smaller, larger) & np.not_equal.outer(
            components, components
        )
        return tile.select(["tile", "node", "component"]).filter(
            is_candidate.any(axis=1)
        )

    prefiltered = apply_bloom_filter(
        sketches, xxhash64("node"), tiles.select(xxhash64("node"))
    )
    members = tiles.select("tile", "node", "component").join(prefiltered, "node")
    schema = "tile bigint, node bigint, component bigint"
    return materialize(_apply_per_tile(members, filter_tile, schema), "promising")


def _verify_candidates(
    members: DataFrame, docs: DataFrame, resemblance: SimilarityConfig
) -> DataFrame:
    """Return, per tile, a spanning forest of the components that match by exact Jaccard similarity."""

    def verify_tile(tile: pa.RecordBatch) -> pa.RecordBatch:
        sets = _to_numpy_arrays(tile["shingles"])
        sizes = np.array(list(map(len, sets)))
        overlap = pairwise_intersection_sizes(sets)
        is_match = resemblance.reached(overlap, np.add.outer(sizes, sizes) - overlap)
        edges = tile["component"].to_numpy()[
            np.stack(np.nonzero(np.tril(is_match, -1)))
        ]
        return pa.record_batch(spanning_forest_edges(edges))

    shingle_udf = make_text_udf(
        lambda texts: shingle_sets(texts, resemblance.shingle_words), "array<bigint>"
    )
    memberships = collect_list(struct("tile", "component")).alias("places")
    candidates = members.groupBy(col("node").alias("doc_id")).agg(memberships)
    texts = join_texts(candidates, docs).dropDuplicates(["doc_id"])
    sets = texts.select("places", shingle_udf(col("text")).alias("shingles"))
    tile_members = sets.select(inline("places"), "shingles")
    return _apply_per_tile(tile_members, verify_tile, "a bigint, b bigint")


def _to_numpy_arrays(lists: pa.ListArray) -> list[np.ndarray]:
    offsets = lists.offsets.to_numpy()
    return np.split(lists.flatten().to_numpy(), offsets[1:-1] - offsets[0])


def _apply_per_tile(
    members: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to each tile with at least two members.

    Avoids the per-group overhead of ``applyInArrow``, as most tiles have only two or three members.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tiles = (
            pa.concat_batches(list(group))
            for _, group in groupby_batches(batches, "tile")
        )
        return coalesce_batches(func(tile) for tile in tiles if tile.num_rows > 1)

    sorted_members = fan_out(members, "tile").sortWithinPartitions("tile", "component")
    return sorted_members.mapInArrow(process_partition, schema)
