"""Tests for secret scanning. All keys, tokens and passwords here are synthetic."""

import random
import re

import pytest

from strandline.llm.randomness import (
    ALPHABETS,
    combined_p_value,
    chi_squared_tail,
    infer_encoding,
    runs_p_value,
    serial_correlation_p_value,
    uniformity_p_values,
)
from tests.llm.texts import documents, words


def reference_secret_spans(text: str | None) -> list[tuple]:
    key_pattern = "(?ai)(password|passwd|secret|token|api_?key)"
    assignments = re.finditer(
        key_pattern + """["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", text or ""
    )
    spans = [(*m.span(), "assign") for m in assignments if len(m[2]) >= 6]
    for kind, pattern, min_length in (
        ("access", "AKIA[A-Z0-9]+", 20),
        ("hex", "[0-9a-f]+", 24),
    ):
        spans += [
            (*m.span(), kind)
            for m in re.finditer(pattern, text or "")
            if len(m[0]) >= min_length
        ]
    return sorted(spans, key=lambda span: span[0])


def random_token(rng: random.Random, encoding: str, length: int) -> str:
    return "".join(rng.choices(ALPHABETS[encoding], k=length))


@pytest.mark.parametrize(
    "statistic, degrees, tail",
    [(3.841, 1, 0.05), (9.210, 2, 0.01), (24.996, 15, 0.05), (0, 4, 1)],
)
def test_chi_squared_tail_matches_reference_values(statistic, degrees, tail):
    assert chi_squared_tail(statistic, degrees) == pytest.approx(tail, rel=1e-3)


@pytest.mark.parametrize("encoding", ["base16", "base32", "base64"])
def test_random_tokens_have_approximately_uniform_p_values(encoding):
    rng = random.Random(1)
    p_values = [
        combined_p_value(random_token(rng, encoding, 40), encoding) for _ in range(1000)
    ]
    assert (
        20 < sum(p < 0.05 for p in p_values) < 100
        and 400 < sum(p < 0.5 for p in p_values) < 600
    )


def test_each_randomness_test_detects_its_target_pattern():
    assert max(uniformity_p_values("aaaeaaaeeaaaaaeaaaeaaaaa", "base16")) < 1e-6
    assert runs_p_value([0, 9, 3, 12, 5, 15, 7, 8] * 4, 16) < 1e-6
    assert serial_correlation_p_value(list(range(32))) < 1e-6


def test_infer_encoding_picks_smallest_matching_alphabet():
    expected = {"0a": "base16", "Z7": "base32", "z/": "base64", "é": None}
    assert {token: infer_encoding(token) for token in expected} == expected
