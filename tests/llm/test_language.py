"""Tests for language identification: forward-backward correctness and held-out accuracy."""

import itertools
import random

import numpy as np
import pytest

from strandline.llm.crf import forward_backward
from strandline.llm.language import fit_language_model, label_languages
from tests.llm.texts import EDGE_CASE_TEXTS, SYLLABLES, by_id, documents, generate_prose


def test_forward_backward_matches_sum_over_all_paths():
    rng = np.random.default_rng(1)
    offsets = np.array([0, 0, 3, 4, 9, 9, 11])
    scores = 3 * rng.normal(size=(11, 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros_like(scores)
    transition_counts = np.zeros_like(transitions)
    for start, end in itertools.pairwise(np.unique(offsets)):
        tokens, paths = np.arange(start, end), list(
            itertools.product(range(3), repeat=end - start)
        )
        weights = np.exp(
            [scores[tokens, p].sum() + transitions[p[:-1], p[1:]].sum() for p in paths]
        )
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[tokens, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    actual = forward_backward(scores, transitions, offsets)
    assert np.allclose(actual[0], marginals) and np.allclose(
        actual[1], transition_counts
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(2)
    langs = ["north"] * 400 + ["south"] * 100 + ["east"] * 5
    rows = [
        (doc_id, generate_prose(rng, 60, lang), lang)
        for doc_id, lang in enumerate(langs)
    ]
    rows += [(600, None, "north"), (601, "words", None)]
    rows += [(602, "12", "digits"), (None, "a", "no id")]
    return fit_language_model(
        documents(spark, rows + rows[:9], "lang string"), max_examples=120
    )


def test_labels_held_out_documents_including_rare_language(spark, model):
    rng = random.Random(3)
    langs = list(SYLLABLES) * 40
    texts = [generate_prose(rng, rng.randint(4, 200), lang) for lang in langs]
    predictions = by_id(label_languages(documents(spark, enumerate(texts)), model))
    assert model.languages == ("east", "north", "south")
    assert [predictions[doc_id].lang_pred for doc_id in range(len(langs))] == langs
    assert all(0.8 < row.score <= 1 for row in predictions.values())


def test_detects_language_spans_and_predicts_from_full_text(spark, model):
    rng = random.Random(4)
    span_lengths = {"south": 2000, "east": 6, "north": 50_000}
    parts = [
        generate_prose(rng, n_words, lang) for lang, n_words in span_lengths.items()
    ]
    (row,) = label_languages(documents(spark, {1: " ".join(parts)}), model).collect()
    assert [span.lang for span in row.spans] == list(span_lengths)
    assert (row.spans[1].start, row.spans[1].end) == (
        len(parts[0]) + 1,
        len("".join(parts[:2])),
    )
    assert (row.lang_pred, row.score) == (
        "north",
        pytest.approx(50_000 / 52_006, abs=0.01),
    )


def test_self_transitions_have_highest_learned_weight(model):
    assert (model.field.transitions.argmax(axis=1) == np.arange(3)).all()


@pytest.mark.parametrize("texts", [EDGE_CASE_TEXTS, [None], []])
def test_texts_without_letters_are_undetermined(spark, model, texts):
    rows = label_languages(
        documents(spark, [*enumerate(texts)] * 2).coalesce(1), model
    ).collect()
    assert len(rows) == 2 * len(texts)
    for row in rows:
        assert (row.lang_pred == "und") == (not any(map(str.isalpha, row.text or "")))
        assert 0 <= row.score <= 1


def test_predicts_undetermined_without_training_examples(spark):
    docs = documents(spark, [(1, "some words", None)], "lang string")
    assert label_languages(docs, fit_language_model(docs)).first().lang_pred == "und"
