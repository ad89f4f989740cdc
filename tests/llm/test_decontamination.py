"""Tests for benchmark decontamination. All questions are synthetic."""

import random

import pytest

from strandline.llm.decontamination import (
    benchmark_leaks,
    drop_contaminated,
    flag_contaminated,
)
from tests.llm.texts import EDGE_CASE_TEXTS, by_id, documents, generate_prose, words

ITEMS_SCHEMA = "item_id long, text string"
QUESTION_TEMPLATE = (
    "{0} walks {2} {4} to the market and meets {1} there. Later {0} carries {3} bags back home, "
    "while {1} walks only {2} {4} with one of them. How far has {0} gone by the end of it?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format("Tom", "Ana", 5, 3, "km")
PERTURBED_QUESTION = QUESTION_TEMPLATE.format("Zoë", "Raj", "1,200.5", 14, "miles")
SHORT = "which river flows through that town"
SUMS = "12 + 35 * 7 - 4 / 2 + 19 - 8 + 101 = 3"

CONTAMINATED_CASES = {
    "verbatim": (ORIGINAL_QUESTION, 1, False),
    "reflowed": (ORIGINAL_QUESTION.replace(" ", "\n").replace(",", ""), 1, False),
    "lower case": (ORIGINAL_QUESTION.lower(), 1, False),
    "upper case": (ORIGINAL_QUESTION.upper(), 1, False),
    "title case": (ORIGINAL_QUESTION.title(), 1, False),
    "half of it": (ORIGINAL_QUESTION[:88], 1, False),
    "other values": (PERTURBED_QUESTION, 1, True),
    "short item": (SHORT, 2, False),
    "only numbers": (SUMS, None, False),
}
CLEAN_CASES = {
    "one name became two": PERTURBED_QUESTION.replace("Later Zoë", "Later Kim").replace(
        "has Zoë", "has Lou"
    ),
    "two names became one": QUESTION_TEMPLATE.format("Kim", "Kim", 6, 2, "miles"),
    "a common phrase": "bags back home, while Ana walks only 5",
    "other sums": "11 + 30 * 6 - 5 / 1 + 18 - 9 + 100 = 2",
    "an item too short to tell": "yes or no",
}


@pytest.fixture(scope="module")
def benchmark(spark):
    items = [
        (1, ORIGINAL_QUESTION),
        (1, ORIGINAL_QUESTION),
        (2, SHORT),
        (None, SUMS),
        (4, None),
        (5, "yes or no"),
    ]
    return spark.createDataFrame(items, ITEMS_SCHEMA)


@pytest.fixture(scope="module")
def flagged(spark, benchmark):
    rng = random.Random(1)
    passages = {
        name: case[0] for name, case in CONTAMINATED_CASES.items()
    } | CLEAN_CASES
    texts = [
        f"{generate_prose(rng, 30)} {passage} {generate_prose(rng, 30)}"
        for passage in passages.values()
    ]
    rows_by_id = by_id(
        flag_contaminated(documents(spark, [*enumerate(texts)] * 2), benchmark)
    )
    return {name: rows_by_id[doc_id] for doc_id, name in enumerate(passages)}


@pytest.mark.parametrize("name", CONTAMINATED_CASES)
def test_flags_contaminated_documents(flagged, name):
    (leak,) = flagged[name].leaks
    assert (
        flagged[name].contaminated
        and (leak.item_id, leak.reparameterised) == CONTAMINATED_CASES[name][1:]
    )
    assert (leak.coverage == 1) == (name != "half of it")


@pytest.mark.parametrize("name", CLEAN_CASES)
def test_does_not_flag_similar_clean_documents(flagged, name):
    assert (flagged[name].contaminated, flagged[name].leaks) == (False, [])


def test_detects_reparameterised_questions_with_little_fixed_text(spark):
    format_run_question = (
        "{0} ran {1} {2} in {3} minutes. How many {2} does {4} run in {5} hours?".format
    )

    def format_mean_question(start: int) -> str:
        return f"What is the mean of {', '.join(map(str, range(start, start + 20)))}?"

    items = [
        format_run_question("Tom", 5, "km", 30, "Tom", 2),
        format_mean_question(1),
        "What is 15% of 240 dollars?",
        ORIGINAL_QUESTION,
    ]
    contaminated_texts = [
        format_run_question("Ana", 12, "miles", 45, "Ana", 3),
        format_mean_question(50),
        "What is 20% of 90 euros?",
    ]
    clean_texts = [
        format_run_question("Ana", 12, "miles", 45, "Raj", 3),
        format_mean_question(50).replace("What is the mean", "See all other pages"),
        "That is 20% of 90 euros.",
        "Km To The Market And Meets Ana There: Ten Great Tours For Every Season",
    ]
    docs = documents(spark, enumerate([*contaminated_texts, *clean_texts]))
    leaks_df = benchmark_leaks(
        docs, spark.createDataFrame([*enumerate(items)], ITEMS_SCHEMA)
    )
    expected = {(i, i, n_covered, 1.0, True) for i, n_covered in enumerate([16, 25, 7])}
    assert set(map(tuple, leaks_df.collect())) == expected


def test_coverage_matches_brute_force(spark):
    rng = random.Random(2)
    items = [words(rng, rng.randint(8, 40)) for _ in range(20)]
    texts = [
        [
            w
            for item in rng.sample(items, 3)
            for w in item[rng.randrange(20) :] + words(rng, 3)
        ]
        for _ in range(100)
    ]
    expected = set()
    for doc_id, text in enumerate(texts):
        ngrams = {tuple(text[i : i + 8]) for i in range(len(text))}
        for item_id, item in enumerate(items):
            match_starts = [
                i for i in range(len(item) - 7) if tuple(item[i : i + 8]) in ngrams
            ]
            n_covered = len(
                {start + offset for start in match_starts for offset in range(8)}
            )
            if n_covered >= min(13, 0.8 * len(item)):
                expected.add((doc_id, item_id, n_covered))
    docs = documents(spark, enumerate(map(" ".join, texts)))
    leaks_df = benchmark_leaks(
        docs, spark.createDataFrame([*enumerate(map(" ".join, items))], ITEMS_SCHEMA)
    )
    assert (
        len(expected) > 50
        and {tuple(row[:3]) for row in leaks_df.collect()} == expected
    )


def test_keeps_edge_case_rows_and_drops_long_document_with_trailing_leak(
    spark, benchmark
):
    long_text = generate_prose(random.Random(3), 150_000) + " 1." * 50_000
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, long_text]),
        (None, ORIGINAL_QUESTION),
        (99, f"{long_text} {PERTURBED_QUESTION}"),
    ]
    docs = documents(spark, rows)
    assert by_id(drop_contaminated(docs, benchmark)) == by_id(
        documents(spark, rows[:-1])
    )


def test_empty_inputs_produce_no_leaks(spark, benchmark):
    docs = documents(spark, {1: ORIGINAL_QUESTION})
    assert not flag_contaminated(docs, benchmark.limit(0)).first().contaminated
    assert flag_contaminated(docs.limit(0), benchmark).collect() == []
