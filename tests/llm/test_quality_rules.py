"""Tests for quality rules: counts match a brute-force reference and cutoffs meet their guarantee."""

import math
import random
import re
from collections import Counter
from fractions import Fraction
from statistics import NormalDist

import pytest
from pyspark.sql.functions import col, lit

from strandline.llm.corpus import WORD_PATTERN
from strandline.llm.quality_rules import BASE_COUNTS, allowed_failures, screen_by_rules
from tests.llm.texts import EDGE_CASE_TEXTS, by_id, documents, generate_prose

LABELS_SCHEMA = "doc_id long, quality int"


def base_counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(8)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_brute_force_and_only_base_rules_apply_without_labels(spark):
    rng = random.Random(1)
    fragments = ["a", "b", "é#", " ", " ", "\n", "\r\n", "\x0b", "\xa0", "<|>"]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=rng.randint(0, 300))) for _ in range(80)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randint(7, 60))) for _ in range(80)]
    texts += [
        "w " * 8,
        "w " * 9,
        "w " * 100_000,
        generate_prose(rng, 100_000) + " x y" * 6,
    ]
    docs_df = documents(
        spark,
        [(doc_id, text, None) for doc_id, text in enumerate(texts)] * 2,
        "lang string",
    )
    screening = screen_by_rules(docs_df, spark.createDataFrame([], LABELS_SCHEMA))
    assert (
        screening.verdicts.count() == 2 * len(texts) and screening.cutoffs.count() == 0
    )
    for doc_id, row in by_id(screening.verdicts).items():
        assert tuple(row[name] for name in BASE_COUNTS) == base_counts(texts[doc_id])
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert row.kept == (not row.base_failed)


def test_allowed_failures_matches_exact_binomial_bound(spark):
    def exact_bound(n: int) -> int:
        rate, cdf = Fraction(1, 20), 0
        for k in range(n + 1):
            cdf += math.comb(n, k) * rate**k * (1 - rate) ** (n - k)
            if cdf > Fraction(1, 100):
                return k - 1

    trials_df = spark.createDataFrame(
        [(n,) for n in (0, 1, 89, 90, 130, 500, 3000)], "n long"
    )
    actual = trials_df.select("n", allowed_failures(col("n"), 0.05, 0.01)).collect()
    assert all(allowed == exact_bound(n) for n, allowed in actual)


def test_cutoffs_are_calibrated_per_stratum_with_enough_labels(spark):
    rng, rows, is_good = random.Random(2), [], {}
    for lang, count in (("plain", 700), (None, 700), ("marked", 300), ("rare", 30)):
        for _ in range(count):
            doc_id, text = len(rows), generate_prose(rng, 80)
            is_good[doc_id] = rng.random() < 0.85
            # Synthetic low-quality text. In the "marked" stratum, some good documents look the same.
            low_quality_text = text.upper() if doc_id % 3 else text.replace(" ", " | ")
            looks_bad = not is_good[doc_id] or (
                lang == "marked" and rng.random() < 0.15
            )
            rows.append((doc_id, low_quality_text if looks_bad else text, lang))
    labelled_ids = [
        doc_id for doc_id, _, lang in rows if doc_id % 2 or lang == "marked"
    ]
    labels_df = spark.createDataFrame(
        [(doc_id, int(is_good[doc_id])) for doc_id in labelled_ids] + [(0, None)],
        LABELS_SCHEMA,
    )
    screening = screen_by_rules(documents(spark, rows, "lang string"), labels_df)
    verdicts = by_id(screening.verdicts)
    outcome_counts = Counter(
        (lang, is_good[doc_id], verdicts[doc_id].kept) for doc_id, _, lang in rows
    )
    for lang in ("plain", None, "marked", "rare"):
        assert (
            outcome_counts[lang, True, False] <= 0.05 * outcome_counts[lang, True, True]
        )
    assert (
        not outcome_counts["plain", False, True]
        and not outcome_counts[None, False, True]
    )
    assert not outcome_counts["rare", False, False]
    cutoffs = {row.stratum: row for row in screening.cutoffs.collect()}
    assert set(cutoffs) == {"plain", None, "marked"}
    assert cutoffs["marked"].tolerance > cutoffs["plain"].tolerance
    assert all(row.n_rejected <= row.n_allowed for row in cutoffs.values())
    failed_rules = {name for row in verdicts.values() for name in row.failed_rules}
    assert {"capitals", "symbols"} <= failed_rules


def test_empty_input_returns_no_verdicts(spark):
    labels_df = spark.createDataFrame([(1, 1)], LABELS_SCHEMA)
    assert (
        screen_by_rules(documents(spark, [], "lang string"), labels_df).verdicts.count()
        == 0
    )


def test_allowed_failures_handles_label_counts_above_max_array_size(spark):
    n_trials, rate, alpha = 10**10, 0.05, 0.01
    allowed = (
        spark.range(1).select(allowed_failures(lit(n_trials), rate, alpha)).first()[0]
    )
    normal_approx = NormalDist(n_trials * rate, (n_trials * rate * (1 - rate)) ** 0.5)
    assert allowed == pytest.approx(normal_approx.inv_cdf(alpha), abs=3)
