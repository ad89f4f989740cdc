"""Tests for toxicity detection: segments against brute force, classification on held-out documents."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from strandline.llm.segments import find_maximal_segments
from strandline.llm.toxicity import filter_toxic_docs, fit_toxicity, score_toxicity
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    replace_random_words,
    generate_prose,
    words,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def random_toxic_word(rng: random.Random) -> str:
    # Synthetic placeholders for insults. The second gets a random suffix to simulate inflection.
    return rng.choice(["Blorp", "zwaxx" + words(rng, 1)[0]])


def inject_toxic_words(rng: random.Random, text: str) -> str:
    tokens = text.split(" ")
    for _ in range(3 + len(tokens) // 50):
        tokens.insert(rng.randrange(len(tokens)), random_toxic_word(rng))
    return " ".join(tokens)


def max_scoring_segments(scores: list[int], offset: int = 0) -> list[tuple]:
    """Find the highest-scoring segment (the shortest on ties), then recurse on both sides of it."""
    spans = [(start, end) for end in range(len(scores) + 1) for start in range(end)]
    if not spans or max(scores) <= 0:
        return []
    start, end = max(
        spans, key=lambda span: (sum(scores[slice(*span)]), span[0] - span[1])
    )
    best_segment = (offset + start, offset + end - 1, sum(scores[start:end]))
    return [
        *max_scoring_segments(scores[:start], offset),
        best_segment,
        *max_scoring_segments(scores[end:], offset + end),
    ]


@given(st.lists(st.sampled_from([-2, -2, -2, 1, 2, 3, 7]), max_size=30))
def test_maximal_segments_match_brute_force(scores):
    positive_scores = [(pos, score) for pos, score in enumerate(scores) if score > 0]
    assert find_maximal_segments(positive_scores, -2) == max_scoring_segments(scores)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    texts = {doc_id: generate_prose(rng, rng.randint(20, 200)) for doc_id in range(400)}
    texts |= {
        doc_id: inject_toxic_words(rng, texts[doc_id]) for doc_id in range(0, 400, 8)
    }
    duplicated_text = inject_toxic_words(rng, generate_prose(rng, 200) + " bystander")
    texts |= {
        doc_id: replace_random_words(rng, duplicated_text, 1)
        for doc_id in range(400, 800, 8)
    }
    labels = [(doc_id, int(doc_id % 8 == 0)) for doc_id in texts] + [
        (1, None),
        (None, 1),
        (999, 0),
        (0, 1),
    ]
    return fit_toxicity(
        documents(spark, texts | {999: None}),
        spark.createDataFrame(labels, LABELS_SCHEMA),
    )


def test_classifies_unseen_documents(spark, model):
    rng = random.Random(2)
    texts = {doc_id: generate_prose(rng, rng.randint(10, 400)) for doc_id in range(200)}
    texts |= {
        doc_id: inject_toxic_words(rng, texts[doc_id]) for doc_id in range(0, 200, 4)
    }
    non_toxic_docs = by_id(filter_toxic_docs(documents(spark, texts), model))
    assert set(non_toxic_docs) == {doc_id for doc_id in texts if doc_id % 4}
    assert all(row.score == "mine" for row in non_toxic_docs.values())


def test_lexicon_excludes_benign_words_from_near_duplicate_toxic_texts(model):
    assert {"blorp", "zwaxx*"} <= set(model.lexicon.terms)
    assert "bystander" not in model.lexicon.terms


def test_benign_words_sharing_a_prefix_with_toxic_terms_are_not_flagged(spark, model):
    docs_df = documents(spark, {1: "Blossom blocks bloom, and zwart zwaan. " * 9})
    assert filter_toxic_docs(docs_df, model).count() == 1


def test_locates_all_toxic_passages_in_long_text(spark, model):
    rng = random.Random(3)
    passage = "Blorp, zwaxxnew and BLORP zwaxx blorp"
    filler = "İ\U0001f600 " + generate_prose(rng, 100_000)
    text = f"{filler} {passage} {filler} {passage}"
    scored = by_id(score_toxicity(documents(spark, {1: text, 2: filler}), model))
    assert [text[p.start : p.end] for p in scored[1].passages] == [passage] * 2
    assert scored[1].score > 0.5 > scored[2].score and not scored[2].passages


def test_edge_case_rows_get_minimum_score(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), *enumerate(EDGE_CASE_TEXTS), (None, "plain")]
    scored = score_toxicity(documents(spark, rows), model).collect()
    assert len(scored) == len(rows) and not any(row.passages for row in scored)
    (score,) = {row.score for row in scored}
    assert 0 <= score < 0.5


@pytest.mark.parametrize("labels", [[], [(1, 0)]])
def test_nothing_is_flagged_without_labels_for_both_classes(spark, labels):
    docs_df = documents(spark, {1: "some words"})
    model = fit_toxicity(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert filter_toxic_docs(docs_df, model).count() == 1
    assert score_toxicity(docs_df.limit(0), model).collect() == []
