"""Tests for corpus mixing against a reference budget allocation and fair-queueing guarantees."""

import itertools
import random
from collections import Counter

import pytest

from strandline.llm.mixing import build_mixed_corpus, plan_mix
from tests.llm.texts import by_id, documents
from tests.support import settings

SOURCES = ["B", "a", "é", "～", "\U0001f600", "wordless", None]


def reference_budget_allocation(
    sizes: dict, weights: dict, budget: float, max_epochs: int
) -> dict:
    capped = {}
    while True:
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining_budget = budget - sum(capped.values())
        targets = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            s: max_epochs * sizes[s]
            for s in targets
            if targets[s] > max_epochs * sizes[s]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    sampled_sources = rng.choices(SOURCES, [30, 2, 8, 1, 9, 1, 10], k=900)
    generated_rows = [
        (doc_id, " \n" if source == "wordless" else "w\t" * rng.randint(0, 30), source)
        for doc_id, source in enumerate(sampled_sources)
    ]
    return [*generated_rows, (900, None, "a"), (901, "x\xa0y", "B")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return documents(spark, [*rows, *rows[:50], (None, "no id", "B")], "source string")


@pytest.fixture(scope="module")
def mix(spark, docs):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        return plan_mix(docs, (3, 1, 2), budget=1.5, max_epochs=2)


def test_targets_are_capped_redistributed_and_met_within_tolerance(mix, rows):
    plan = by_id(mix.documents)
    sizes = Counter()
    sampled_words = Counter()
    assert mix.documents.count() == len(rows)
    for doc_id, text, source in rows:
        row = plan[doc_id]
        assert row.size == len((text or "").encode().split())
        assert row.taken in (0, row.size, 2 * row.size)
        sizes[source] += row.size
        sampled_words[source] += row.taken
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_budget_allocation(
        sizes,
        dict(zip(sorted_sources, itertools.cycle((3, 1, 2)))),
        1.5 * sizes.total(),
        2,
    )
    for row in plan.values():
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
    assert all(abs(sampled_words[source] - targets[source]) <= 60 for source in sizes)
    assert 0 <= 1.5 * sizes.total() - sampled_words.total() < 30


def test_every_stream_prefix_matches_target_proportions(docs, mix):
    plan = by_id(mix.documents)
    stream = build_mixed_corpus(docs, mix).collect()
    targets = {row.source: row.target for row in plan.values()}
    emitted_words, epochs = Counter(), {}
    for row in stream:
        assert row.words_before == emitted_words.total() and row.size == "mine"
        assert row.epoch >= epochs.get(row.source, 0)
        emitted_words[row.source] += plan[row.doc_id].size
        epochs[row.source] = row.epoch
        progress = emitted_words.total() / sum(targets.values())
        assert all(
            abs(emitted_words[source] - progress * targets[source]) <= 90
            for source in targets
        )


def test_mix_is_independent_of_partitioning(docs, mix):
    repartitioned_mix = plan_mix(
        docs.repartition(3), (3, 1, 2), budget=1.5, max_epochs=2
    )
    assert sorted(repartitioned_mix.stream.collect()) == sorted(mix.stream.collect())


def test_named_weights_exclude_unlisted_sources_and_long_text_is_fully_counted(spark):
    rows = [(1, "w " * 300_000, "named"), (2, "a b", None), (3, "c d", "other")]
    mix = plan_mix(
        documents(spark, rows, "source string"), {"named": 1, None: 5, "absent": 1}
    )
    assert {doc_id: row.taken for doc_id, row in by_id(mix.documents).items()} == {
        1: 300_000,
        2: 2,
        3: 0,
    }


def test_short_documents_fill_budget_when_long_document_does_not_fit(spark):
    rows = [(n, "w " * (10 if n >= 8 else 5000), f"source {n % 8}") for n in range(808)]
    mix = plan_mix(documents(spark, rows, "source string"), (1,), budget=0.15)
    assert {
        n_words for _, n_words in mix.documents.groupBy("source").sum("taken").collect()
    } == {900}


def test_empty_input_returns_empty_mix(docs):
    mix = plan_mix(docs.limit(0), (1,))
    assert mix.documents.count() == build_mixed_corpus(docs.limit(0), mix).count() == 0


def test_rejects_negative_weights(docs):
    with pytest.raises(ValueError):
        plan_mix(docs, (1, -1))
