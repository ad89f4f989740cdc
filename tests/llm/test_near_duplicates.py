"""Tests for near-duplicate grouping against exact all-pairs Jaccard similarity of shingle sets."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from strandline.llm.linking import linked_groups
from strandline.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from strandline.llm.sketches import union_sketch_counts
from tests.brute_force.sequences import connected_components
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    replace_random_words,
    generate_prose,
    words,
)


def shingles(text: str | None) -> set:
    tokens = (text or "").encode().lower().split()
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}


def make_edge_case_corpus() -> list[str | None]:
    rng = random.Random(1)
    base = generate_prose(rng, 150)
    boilerplate = generate_prose(rng, 40)
    tokens = words(rng, 400)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One two",
        "one\tTWO ",
        "two one",
        "É b",
        "é b",
    ]
    texts += [replace_random_words(rng, base, rng.randint(0, 6)) for _ in range(700)]
    texts += [
        f"{boilerplate} {generate_prose(rng, rng.randint(1, 60))}" for _ in range(80)
    ]
    texts += [" ".join(tokens[start : start + 200]) for start in range(0, 200, 12)]
    texts += [" ".join(tokens[:size]) for size in (24, 21, 104, 88)]
    long_text = generate_prose(rng, 60_000)
    texts += [
        long_text,
        replace_random_words(rng, long_text, 300),
        long_text[:90_000] + generate_prose(rng, 40_000),
    ]
    rng.shuffle(texts)
    return texts


def test_groups_match_brute_force(spark):
    texts = dict(enumerate(make_edge_case_corpus(), -5))
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for (a, x), (b, y) in itertools.combinations(shingle_sets.items(), 2)
        if (n_shared := len(x & y))
        and 100 * n_shared >= 85 * (len(x) + len(y) - n_shared)
    ]
    group_ids = {
        doc_id: min(group)
        for group in connected_components(list(texts), edges)
        for doc_id in group
    }
    rows = [*texts.items(), *list(texts.items())[:40], (None, "One two")]
    groups_df = near_duplicate_groups(documents(spark, rows), SimilarityConfig(0.85))
    expected = {
        doc_id: (
            doc_id,
            len(shingle_sets[doc_id]),
            group_ids[doc_id],
            group_ids[doc_id] == doc_id,
        )
        for doc_id in texts
    }
    assert by_id(groups_df) == expected | {None: (None, 1, None, True)}
    assert groups_df.count() == len(rows)


def test_keeps_one_unmodified_document_per_group(spark):
    tokens = words(random.Random(2), 24)
    texts = {
        3: " ".join(tokens),
        2: " ".join(tokens[:20]),
        7: " ".join(tokens[:12]),
        8: "",
        9: "",
    }
    docs = documents(spark, texts)
    assert by_id(drop_near_duplicates(docs)) == by_id(docs.where("doc_id != 3"))


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, {})).count() == 0


def test_union_sketch_counts_match_bottom_k_of_union():
    rng = np.random.default_rng(3)
    sets = [
        np.sort(rng.choice(300, size, replace=False))
        for size in (5, 16, 17, 100, 250, 290)
    ]
    shared_counts, sample_sizes = union_sketch_counts(
        [values[:16] for values in sets], 16
    )
    for a, b in itertools.permutations(range(len(sets)), 2):
        sample = np.union1d(sets[a], sets[b])[: sample_sizes[a, b]]
        assert sample_sizes[a, b] >= 16
        assert (
            shared_counts[a, b]
            == np.isin(sample, np.intersect1d(sets[a], sets[b])).sum()
        )


def test_oversized_bucket_is_split_into_small_tiles_without_losing_edges(spark):
    members_df = spark.range(600).select(
        lit(1).alias("bucket"), "id", lit(1).alias("load")
    )
    tile_sizes = []

    def find_edges(tiles_df):
        tile_sizes.extend(row[1] for row in tiles_df.groupBy("tile").count().collect())
        pairs_df = tiles_df.alias("a").join(tiles_df.alias("b"), "tile")
        in_clique = "greatest(a.node, b.node) < 580"
        is_bridge_edge = "a.node = 599 AND b.node = 7"
        edges_df = pairs_df.where(
            f"{in_clique} OR {is_bridge_edge} OR a.node = 590 AND b.node = 591"
        )
        return edges_df.select("a.component", "b.component")

    labels = dict(
        linked_groups(
            members_df.withColumnRenamed("id", "node"), find_edges, 10, 20
        ).collect()
    )
    assert labels == dict.fromkeys([*range(1, 580), 599], 0) | {591: 590}
    assert max(tile_sizes) < 80 and sum(size**2 for size in tile_sizes) < 600**2 / 4


def test_rejects_invalid_threshold():
    with pytest.raises(ValueError):
        SimilarityConfig(threshold=0)
