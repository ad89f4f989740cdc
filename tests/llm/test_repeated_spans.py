"""Tests for repeated span removal against brute force, and its sort components against ``sorted``."""

import itertools
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from strandline.llm import suffix_runs
from strandline.llm.characters import sizes_to_offsets
from strandline.llm.loser_tree import merge_sorted_runs
from strandline.llm.repeated_spans import remove_repeated_spans
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    replace_random_words,
    generate_prose,
)

STRINGS = st.tuples(*[st.sampled_from([0, 1, 2**64 - 1])] * 3)


def reference_span_removal(
    texts: dict[int, str | None], window_size: int
) -> dict[int, tuple]:
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data, spans = (texts[doc_id] or "").encode(), []
        windows = [
            data[pos : pos + window_size] for pos in range(len(data) - window_size + 1)
        ]
        for pos in (pos for pos, window in enumerate(windows) if window in seen):
            spans.append(
                (
                    spans.pop()[0] if spans and spans[-1][1] >= pos else pos,
                    pos + window_size,
                )
            )
        boundaries = [0, *itertools.chain(*spans), len(data)]
        results[doc_id] = spans, b"".join(
            data[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )
        seen.update(windows)
    return results


@given(st.lists(st.lists(STRINGS, min_size=1).map(sorted), min_size=1, max_size=9))
def test_loser_tree_merges_sorted_runs(runs):
    def common_prefix_length(a: tuple, b: tuple) -> int:
        return next((i for i in range(3) if a[i] != b[i]), 3)

    rows = list(itertools.chain(*runs))
    lcp_lengths = [
        lcp
        for run in runs
        for lcp in (
            0,
            *itertools.starmap(common_prefix_length, itertools.pairwise(run)),
        )
    ]
    order = merge_sorted_runs(
        np.array(rows, np.uint64),
        np.array(lcp_lengths),
        sizes_to_offsets(list(map(len, runs))),
    )
    assert sorted(order) == list(range(len(rows))) and [
        rows[i] for i in order
    ] == sorted(rows)


def test_front_coding_round_trips():
    rng = random.Random(1)
    params = suffix_runs.WindowParams(50)
    text = np.frombuffer(
        (generate_prose(rng, 300, "south") * 3 + "\0" * 200).encode(), np.uint8
    )
    passages = suffix_runs.Passages(
        text, np.array([0, 999, len(text)]), *np.array([[-4, 2**62], [7, 0]])
    )
    run = suffix_runs.build_sorted_run(
        suffix_runs.sample_suffixes(passages, params, lambda s: s % 9 == 0), params
    )
    decoded = suffix_runs.merge_encoded_runs(
        [suffix_runs.front_encode(run, params)], params
    )
    assert all(map(np.array_equal, run, decoded))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    passage = generate_prose(rng, 30, "east")
    base_text = generate_prose(rng, 200, "south")
    long_text = generate_prose(rng, 50_000)
    corpus = [
        f"{generate_prose(rng, 4)} {passage} {generate_prose(rng, 4)}"
        for _ in range(1500)
    ]
    corpus += [
        replace_random_words(rng, base_text, rng.randint(0, 25)) for _ in range(30)
    ]
    corpus += [
        "".join(rng.choices("a\0", [12, 1], k=rng.randint(40, 200))) for _ in range(60)
    ]
    corpus += [
        long_text[start : start + size]
        for start in (0, 131_050)
        for size in (49, 50, 51)
    ]
    corpus += [
        long_text,
        long_text[1000:] + "é",
        "a" * 300_000,
        "abc" * 40,
        "bca" * 70,
        *EDGE_CASE_TEXTS,
    ]
    corpus += ["x" * 30, "x" * 30, "x" * 60]
    return dict(zip(rng.sample(range(-(2**40), 2**40), len(corpus)), corpus))


@pytest.mark.parametrize(
    "options",
    [
        {"window": 50},
        {"window": 50, "suffixes_per_bucket": 1500, "max_fan_out": 4},
        {"window": 21},
    ],
)
def test_span_removal_matches_brute_force(spark, texts, options):
    rows = [*texts.items(), *list(texts.items())[:20], (None, "a" * 99)]
    actual = by_id(remove_repeated_spans(documents(spark, rows), **options))
    actual = {
        doc_id: (list(map(tuple, row.removed_spans)), row.kept_bytes)
        for doc_id, row in actual.items()
    }
    assert actual == reference_span_removal(texts, options["window"]) | {
        None: ([], b"a" * 99)
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(documents(spark, {})).collect() == []
