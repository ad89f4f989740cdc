"""Exact Jaccard similarity joins on sets of tokens.

Inputs have ``content_id`` and ``tokens`` (distinct) columns, with identical sets already
deduplicated. Sets are joined on a shared *signature*, and three filters keep the candidate pairs
few and cheap to evaluate:

- Prefix filter: with tokens ordered from rare to frequent, two sets that meet the threshold share
  one of their first few tokens. Only these are used as signatures, so a token that occurs in most
  sets generates almost no candidates (Xiao et al., "Efficient similarity joins for near duplicate
  detection", WWW 2008).
- Token-pair signatures: if sets far outnumber tokens, as with gene clusters and protein domains, no
  token is rare. The caller then sets ``by_pairs`` to use pairs of tokens as signatures (Wang et
  al., "Can we beat the prefix filtering?", 2012).
- Bitmap filter: a 64-bit fingerprint of each set prunes most false positives before they are
  shuffled (Sandes et al., "Bitmap filter", Information Systems 2020).
"""

from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_size,
    bit_count,
    call_function,
    ceil,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    row_number,
    shiftright,
    struct,
    xxhash64,
)

from strandline.operators.components import (
    connected_components,
    merge_components,
    with_component,
)
from strandline.operators.skew import (
    explode_blocks,
    join_with_full_parallelism,
    assign_block,
    salted_join,
    with_group_aggregates,
)
from strandline.workspace import materialize, stores_result

# similarity_groups avoids all-pairs comparison for signatures shared by more than this many sets.
CROWD = 100
_STRICTER_THRESHOLDS = (0.9, 0.8, 0.65)


def find_similar_pairs(
    sets: DataFrame, threshold: float, *, by_pairs: bool
) -> DataFrame:
    """Return each unordered pair of distinct sets whose similarity meets the threshold.

    The result has columns ``id_a``, ``id_b``, ``n_shared`` and ``n_union``.
    """
    signatures = _signatures(sets, threshold, by_pairs)
    return _verify_candidates(
        _self_join_candidates(signatures, threshold), sets, sets, threshold
    )


def find_closest_pairs(
    left: DataFrame, right: DataFrame, threshold: float, n: int, *, by_pairs: bool
) -> DataFrame:
    """Like ``find_similar_pairs``, with ``id_a`` from ``left`` and ``id_b`` from ``right``.

    A pair may be omitted if its ``id_a`` has ``n`` more similar matches. Stricter thresholds are
    therefore searched first, and a left set that already has ``n`` matches, as in a dense cluster,
    is excluded from later passes.
    """
    tagged_sides = [
        sets.select(struct("content_id", lit(is_left).alias("is_left")), "tokens")
        for sets, is_left in ((left, True), (right, False))
    ]
    all_sets = tagged_sides[0].union(tagged_sides[1]).toDF("content_id", "tokens")
    signatures = _signatures(all_sets, threshold, by_pairs)
    pending_queries, targets = (
        signatures.where(col("id.is_left") == is_left).withColumn(
            "id", col("id.content_id")
        )
        for is_left in (True, False)
    )

    def search(queries: DataFrame, min_similarity: float) -> DataFrame:
        in_prefix = _meets_threshold(
            col("rest"), col("size") + col("rest"), min_similarity
        )
        candidates = _generate_candidates(
            queries.where(in_prefix), targets.where(in_prefix), min_similarity
        )
        return _verify_candidates(candidates, left, right, min_similarity)

    results = []
    for stricter_threshold in _STRICTER_THRESHOLDS:
        if stricter_threshold > threshold:
            pairs = materialize(
                search(pending_queries, stricter_threshold), "close-pairs"
            )
            completed_ids = (
                pairs.groupBy("id_a").count().where(col("count") >= n).select("id_a")
            )
            results.append(pairs.join(completed_ids, "id_a", "left_semi"))
            pending_queries = materialize(
                pending_queries.join(completed_ids.toDF("id"), "id", "left_anti"),
                "seekers",
            )
    return reduce(DataFrame.unionByName, results, search(pending_queries, threshold))


@stores_result
def similarity_groups(
    sets: DataFrame, threshold: float, *, by_pairs: bool
) -> DataFrame:
    """Compute the connected components of the similarity graph; see ``connected_components``.

    Components need far fewer edges than all similar pairs. Sets that share a frequent signature are
    first compared with a single representative. Only those left in different components are then
    compared pairwise, so a large cluster of near-duplicates costs about one comparison per member.
    """
    signatures = _signatures(sets, threshold, by_pairs)
    is_frequent = col("holders") > CROWD

    def build_edges(candidates: DataFrame) -> DataFrame:
        return _verify_candidates(candidates, sets, sets, threshold).select(
            "id_a", "id_b"
        )

    candidates = _self_join_candidates(signatures.where(~is_frequent), threshold)
    frequent_signatures = signatures.where(is_frequent)
    representative_id = F.max(struct(col("rest") / col("size"), "id")).id
    with_representative = with_group_aggregates(
        frequent_signatures, ["signature"], representative_id.alias("leader")
    )
    labels = connected_components(
        build_edges(candidates.union(with_representative.select("id", "leader")))
    )
    missed_edges = build_edges(
        _cross_component_candidates(
            with_component(frequent_signatures, "id", labels), threshold
        )
    )
    missed_edges = materialize(missed_edges, "missed-links")
    for id_col in ("id_a", "id_b"):
        missed_edges = (
            with_component(missed_edges, id_col, labels)
            .drop(id_col)
            .withColumnRenamed("component", id_col)
        )
    return merge_components(labels, missed_edges)


def _to_integer_ratio(threshold: float) -> tuple[int, int]:
    if not 0 < threshold <= 1:
        raise ValueError(
            f"a similarity threshold lies above 0 and at most at 1, not {threshold}"
        )
    return Fraction(threshold).limit_denominator(10_000).as_integer_ratio()


@stores_result
def _signatures(sets: DataFrame, threshold: float, by_pairs: bool) -> DataFrame:
    """Build signature rows such that any two similar sets share a ``signature``.

    Each row has its set's ``id``, ``size`` and ``fingerprint``, and the number of sets with the
    signature in ``holders``. If the signature is the first that two sets share, ``rest`` is an
    upper bound on their overlap.
    """
    slack = col("spare")
    prefixes = _extract_prefix_tokens(sets, threshold)
    if not by_pairs:
        return prefixes.where(slack >= 0)

    prefixes = materialize(prefixes, "prefixes")
    first_tokens = prefixes.where(slack >= 0)
    second_tokens = prefixes.select("id", "signature", "rest").toDF(
        "id", "second", "second_rest"
    )
    pair_cols = {
        "signature": xxhash64("signature", "second"),
        "rest": col("second_rest") + 1,
    }
    token_pairs = (
        first_tokens.join(second_tokens, "id")
        .where("second_rest < rest")
        .withColumns(pair_cols)
    )
    single_token_signatures = first_tokens.where(col("rest") - slack == 1)
    signatures = (
        token_pairs.select(*first_tokens.columns)
        .union(single_token_signatures)
        .drop("holders")
    )
    frequency = count("*").alias("holders")
    with_frequency = with_group_aggregates(
        materialize(signatures, "token-pairs"), ["signature"], frequency
    )
    return with_frequency.where("holders > 1")


def _extract_prefix_tokens(sets: DataFrame, threshold: float) -> DataFrame:
    """Return each set's tokens that can be the rarest or second rarest shared with a similar set.

    ``rest`` counts the set's tokens from this one onward, and ``spare`` is ``rest`` minus the
    minimum overlap that the set requires.
    """
    numerator, denominator = _to_integer_ratio(threshold)
    min_overlap = ceil(col("size") * numerator / denominator)

    def flip_bit(bits: Column, token: Column) -> Column:
        return bits.bitwiseXOR(
            call_function("shiftleft", lit(1).cast("bigint"), F.hash(token))
        )

    with_fingerprint = sets.select(
        col("content_id").alias("id"),
        array_size("tokens").cast("bigint").alias("size"),
        aggregate("tokens", lit(0).cast("bigint"), flip_bit).alias("fingerprint"),
        "tokens",
    )
    postings = with_fingerprint.withColumn("token", explode("tokens")).select(
        "id", "size", "fingerprint", xxhash64("token").alias("signature")
    )
    shared_tokens = (
        postings.groupBy("signature")
        .agg(count("*").alias("holders"))
        .where("holders > 1")
    )
    frequency_window = Window.partitionBy("id").orderBy(desc("holders"), "signature")
    return (
        salted_join(postings, shared_tokens, ["signature"])
        .withColumn("rest", row_number().over(frequency_window).cast("bigint"))
        .withColumn("spare", col("rest") - min_overlap)
        .where(col("spare") >= -1)
    )


def _meets_threshold(overlap: Column, total_size: Column, threshold: float) -> Column:
    numerator, denominator = _to_integer_ratio(threshold)
    return overlap * (numerator + denominator) >= total_size * numerator


def _generate_candidates(
    left: DataFrame, right: DataFrame, threshold: float
) -> DataFrame:
    """Join on signature and keep the pairs whose overlap upper bound meets the threshold."""

    def prepare_side(signatures: DataFrame, block: Column, suffix: str) -> DataFrame:
        renames = {
            name: name + suffix for name in signatures.columns if name != "signature"
        }
        return signatures.withColumn("block", block).withColumnsRenamed(renames)

    frequency = col("holders")
    total_size = col("size_a") + col("size_b")
    # Each differing fingerprint bit implies at least one token that is in only one of the sets.
    hamming_distance = bit_count(col("fingerprint_a").bitwiseXOR(col("fingerprint_b")))
    max_overlap = least(
        "rest_a", "rest_b", shiftright(total_size - hamming_distance, 1)
    )
    sides = prepare_side(left, assign_block("id", frequency), "_a"), prepare_side(
        right, explode_blocks(frequency), "_b"
    )
    joined = join_with_full_parallelism(*sides, ["signature", "block"])
    return joined.where(_meets_threshold(max_overlap, total_size, threshold))


def _self_join_candidates(signatures: DataFrame, threshold: float) -> DataFrame:
    smaller_side = signatures.where(
        _meets_threshold(col("rest"), col("size") * 2, threshold)
    )
    size_a, size_b = col("size_a"), col("size_b")
    is_ordered = (size_a < size_b) | ((size_a == size_b) & (col("id_a") < col("id_b")))
    return (
        _generate_candidates(smaller_side, signatures, threshold)
        .where(is_ordered)
        .select("id_a", "id_b")
    )


def _cross_component_candidates(signatures: DataFrame, threshold: float) -> DataFrame:
    """Generate candidate pairs whose sets are in different components.

    The join never produces pairs within a signature's largest component.
    """
    signatures = materialize(signatures, "crowded-signatures")
    largest_components = (
        signatures.groupBy("signature", "component")
        .count()
        .groupBy("signature")
        .agg(F.max(struct("count", "component")).component.alias("largest"))
    )
    outside_largest = salted_join(signatures, largest_components, ["signature"]).where(
        "component != largest"
    )
    return _generate_candidates(signatures, outside_largest, threshold).where(
        "component_a != component_b"
    )


def _verify_candidates(
    candidates: DataFrame, left: DataFrame, right: DataFrame, threshold: float
) -> DataFrame:
    pairs = candidates.select("id_a", "id_b").distinct()
    for side, sets in (("a", left), ("b", right)):
        tokens = sets.select("content_id", "tokens").toDF(
            f"id_{side}", f"tokens_{side}"
        )
        pairs = pairs.join(tokens, f"id_{side}")
    n_shared = array_size(array_intersect("tokens_a", "tokens_b")).cast("bigint")
    total_size = (array_size("tokens_a") + array_size("tokens_b")).cast("bigint")
    return pairs.where(_meets_threshold(n_shared, total_size, threshold)).select(
        "id_a",
        "id_b",
        n_shared.alias("n_shared"),
        (total_size - n_shared).alias("n_union"),
    )
