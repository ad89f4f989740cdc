"""Tests for the additive quality model, evaluated by held-out accuracy."""

import random

import numpy as np
import pyarrow as pa
import pytest

from strandline.llm.additive import fit_additive_model
from strandline.llm.quality_model import (
    FEATURES,
    fit_quality_model,
    score_quality,
    extract_text_features,
)
from tests.llm.texts import EDGE_CASE_TEXTS, by_id, documents, generate_prose

LABELS_SCHEMA = "doc_id long, quality int"


def make_corpus(seed: int, size: int) -> dict[int, str]:
    """Generate a synthetic corpus in which every third text is corrupted to be low quality."""
    rng = random.Random(seed)
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", "$$$ "),
        lambda text: text[:30] * 20,
    ]
    texts = {
        doc_id: generate_prose(rng, rng.randint(30, 300)) for doc_id in range(size)
    }
    return texts | {
        doc_id: rng.choice(corruptions)(texts[doc_id]) for doc_id in range(0, size, 3)
    }


def test_pairwise_interaction_learns_xor_that_main_effects_cannot():
    features = np.random.default_rng(1).uniform(-1, 1, (6000, 4))
    labels = ((features[:, 1] > 0) != (features[:, 3] > 0)).astype(int)
    main_effects_model, pairwise_model = (
        fit_additive_model(features[:4000], labels[:4000], n_pairs)
        for n_pairs in (0, 1)
    )
    accuracy = [
        np.mean((m.probabilities(features) > 0.5)[4000:] == labels[4000:])
        for m in (main_effects_model, pairwise_model)
    ]
    assert (1, 3) in pairwise_model.tables and accuracy[0] < 0.6 < 0.93 < accuracy[1]


def test_main_effect_learns_non_monotonic_relationship():
    features = np.random.default_rng(2).uniform(-1, 1, (3000, 2))
    model = fit_additive_model(features, (abs(features[:, 0]) < 0.3).astype(int), 0)
    effects = model.contributions(np.array([[-0.8, 0], [0, 0], [0.8, 0]]))
    assert effects[0, 1] > 2 > -2 > max(effects[0, 0], effects[0, 2])
    assert abs(effects[1]).max() < 0.5


def test_extracts_expected_features_from_short_text():
    features = extract_text_features(pa.array(["", "Go go go.\n12 $$\nGo go go.", "x"]))
    assert not features[0].any()
    expected = {"capital_share": 2 / 18, "digit_share": 2 / 18, "symbol_share": 2 / 18}
    expected |= {
        "n_words": 8,
        "sentence_end_share": 2 / 8,
        "repeated_trigram_share": 1 / 8,
    }
    expected |= {"duplicate_line_share": 1 / 3, "top_word_share": 2 / 8}
    assert {
        name: features[1, FEATURES.index(name)] for name in expected
    } == pytest.approx(expected)


@pytest.fixture(scope="module")
def model(spark):
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(600)] + [
        (1, None),
        (None, 0),
        (2, 1),
    ]
    docs = documents(spark, make_corpus(3, 600) | {0: None})
    return fit_quality_model(
        docs, spark.createDataFrame(labels, LABELS_SCHEMA), max_examples=400
    )


def test_classifies_held_out_documents(spark, model):
    scored = by_id(score_quality(documents(spark, make_corpus(4, 300)), model))
    assert (
        sum((row.score >= 0.5) == (doc_id % 3 > 0) for doc_id, row in scored.items())
        >= 297
    )


def test_scores_edge_case_rows_and_uses_full_text(spark, model):
    rng = random.Random(5)
    text_with_clean_prefix = generate_prose(rng, 300) + generate_prose(
        rng, 200_000
    ).replace(" ", "$$$ ")
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *enumerate(EDGE_CASE_TEXTS),
        (None, text_with_clean_prefix),
    ]
    scored = by_id(score_quality(documents(spark, rows), model))
    assert all(0 <= row.score <= 1 for row in scored.values())
    assert scored[0].score == scored[1].score and scored[None].score < 0.5


def test_score_defaults_to_one_half_without_training_examples(spark):
    empty_df = documents(spark, {})
    model = fit_quality_model(empty_df, spark.createDataFrame([], LABELS_SCHEMA))
    assert score_quality(empty_df, model).collect() == []
    assert score_quality(documents(spark, {1: "text"}), model).first().score == 0.5
