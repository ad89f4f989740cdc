"""Detect toxic passages as the maximal-scoring segments of a text.

Each token is scored by the log-odds of its word or stem in toxic versus clean documents, smoothed
with a Dirichlet prior that assumes no difference. Other tokens score slightly below 0, so random
matches stay isolated while toxic ones accumulate into high-scoring segments. Under the
Karlin-Altschul extreme-value distribution, a clean text of n tokens contains a segment of score s
with probability 1 - exp(-K n e^-s). This gives each passage a p-value adjusted for text length.
The passages' surprisals (-log p) are summed, and a logistic regression maps the total to the
probability that the document is toxic.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_min,
    col,
    concat,
    count_if,
    desc,
    explode,
    get,
    lit,
    lower,
    make_valid_utf8,
    pmod,
    regexp_extract_all,
    size,
    sqrt,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from strandline.functions.buffers import row_sums
from strandline.functions.columns import bind
from strandline.llm.characters import Characters, make_text_udf
from strandline.llm.corpus import indices, sample_labelled_docs, with_struct_fields
from strandline.llm.segments import find_maximal_segments
from strandline.operators.layout import fan_out
from strandline.workspace import materialize, temporary_tables

STEM_LENGTHS = (3, 4, 5, 6, 7)
STEM_MARK = "*"

_TOKEN_PATTERN = r"[\p{L}\p{N}]+"
_N_FOLDS = 5
_PRIOR_COUNT = 1.0
_MIN_LOG_ODDS = 3.0
_DOMINANT_TERM_RATIO = 0.6
_PRIOR_COEFFICIENTS = np.array([-3.0, 2.0])
_PRIOR_WEIGHT = 0.25

_PREDICTION_SCHEMA = (
    "struct<score: double, "
    "passages: array<struct<start: bigint, end: bigint, log_odds: double, p_value: double>>>"
)

Passage = tuple[int, int, float]


@dataclass(frozen=True)
class Lexicon:
    """Log-odds of toxic ``terms`` (words, or stems like 'idio*') and of ``background`` tokens."""

    terms: dict[str, float]
    background: float = -0.01

    def scan(self, texts: pa.Array) -> Iterator[tuple[int, list[Passage]]]:
        """Yield each text's token count and its maximal segments as (start, end, score)."""
        characters, starts, ends, token_offsets = _tokenize(texts)
        scores = self.token_scores(characters, starts, ends)
        hits = np.flatnonzero(scores)
        positive_scores = list(zip(hits.tolist(), scores[hits].tolist()))
        hit_offsets = np.searchsorted(hits, token_offsets).tolist()
        for i, (n_tokens, offset) in enumerate(
            zip(np.diff(token_offsets).tolist(), characters.offsets)
        ):
            segments = find_maximal_segments(
                positive_scores[hit_offsets[i] : hit_offsets[i + 1]], self.background
            )
            yield n_tokens, [
                (starts[s.first] - offset, ends[s.last] - offset, s.score)
                for s in segments
            ]

    def token_scores(
        self, characters: Characters, starts: np.ndarray, ends: np.ndarray
    ):
        """Return the highest log-odds among each token's matching terms, or 0 if none match."""
        scores = np.zeros(len(starts))
        for length in (None, *STEM_LENGTHS):
            term_hashes, log_odds = self._hashed_terms(length)
            if len(term_hashes):
                token_idx = np.flatnonzero(ends - starts >= (length or 0))
                token_starts = starts[token_idx]
                hashes = characters.hashes(
                    token_starts, token_starts + length if length else ends[token_idx]
                )
                term_idx = (
                    pc.index_in(hashes, pa.array(term_hashes)).fill_null(-1).to_numpy()
                )
                np.maximum.at(
                    scores, token_idx[term_idx >= 0], log_odds[term_idx[term_idx >= 0]]
                )
        return scores

    def _hashed_terms(self, stem_length: int | None) -> tuple[np.ndarray, np.ndarray]:
        def get_stem_length(term: str) -> int | None:
            return len(term) - 1 if term.endswith(STEM_MARK) else None

        terms = [term for term in self.terms if get_stem_length(term) == stem_length]
        characters = Characters(
            pa.array([term.rstrip(STEM_MARK) for term in terms], pa.string())
        )
        hashes = characters.hashes(characters.offsets[:-1], characters.offsets[1:] - 1)
        return hashes, np.array([self.terms[term] for term in terms])


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, the log of the Karlin-Altschul rate K, and logistic calibration coefficients."""

    lexicon: Lexicon
    log_rate: float
    intercept: float
    slope: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_examples: int = 20_000,
    max_terms: int = 20_000,
) -> ToxicityModel:
    """Fit a toxicity model on up to ``max_examples`` documents labelled 0 or 1 in ``labels``.

    The lexicon is limited to the ``max_terms`` most significant terms. The rate and the logistic
    coefficients are fitted on out-of-fold scores. Null labels are ignored. If either class has no
    examples, the lexicon is empty and all texts get the same score.
    """
    with temporary_tables():
        examples = _assign_folds(
            sample_labelled_docs(docs, labels, label, max_examples)
        )
        *fold_lexicons, lexicon = _fit_lexicons(examples, max_terms)
        lexicon = replace(lexicon, background=_background_log_odds(examples, lexicon))
        fold_lexicons = [
            replace(lex, background=lexicon.background) for lex in fold_lexicons
        ]
        return _calibrate_model(lexicon, _score_out_of_fold(examples, fold_lexicons))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, significance: float = 0.05
) -> DataFrame:
    """Add the toxicity probability ``score`` and the statistically significant ``passages``.

    Each passage has ``start`` and ``end`` offsets in code points, ``log_odds``, and a ``p_value``
    of at most ``significance``. Null and empty texts get no passages and the minimum score. Texts
    are never truncated, and ties between segments go to the shortest. Rows are scored
    independently, including duplicates and rows without an ID. Existing ``score`` and ``passages``
    columns are overwritten.
    """
    return with_struct_fields(
        docs, _predict_toxicity(model, significance), "score", "passages"
    )


def filter_toxic_docs(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, without adding columns."""
    return docs.where(_predict_toxicity(model, significance=0).score < threshold)


def _predict_toxicity(model: ToxicityModel, significance: float) -> Column:
    def predict(n_tokens: int, segments: list[Passage]) -> tuple:
        surprisals = [
            _surprisal(score, n_tokens, model.log_rate) for *_, score in segments
        ]
        passages = [
            (*segment, math.exp(-surprisal))
            for segment, surprisal in zip(segments, surprisals)
        ]
        logit = model.intercept + model.slope * math.log1p(sum(surprisals))
        return _sigmoid(logit), [
            passage for passage in passages if passage[-1] <= significance
        ]

    predict_udf = make_text_udf(
        lambda texts: [predict(*s) for s in model.lexicon.scan(texts)],
        _PREDICTION_SCHEMA,
    )
    return predict_udf(col("text"))


def _tokenize(texts: pa.Array) -> tuple[Characters, np.ndarray, np.ndarray, np.ndarray]:
    characters = Characters.in_lower_case(texts)
    return characters, *characters.runs(characters.where(np.strings.isalnum))


def _token_column() -> Column:
    return regexp_extract_all(lower("text"), lit(_TOKEN_PATTERN), 0)


def _sigmoid(logit):
    return 0.5 * (1 + np.tanh(logit / 2))


def _surprisal(score: float, n_tokens: int, log_rate: float) -> float:
    """Return -log P(a clean text of ``n_tokens`` has a segment scoring at least ``score``)."""
    log_expected = log_rate + math.log(n_tokens) - score
    if log_expected < -20:
        return -log_expected
    return -math.log(-math.expm1(-math.exp(min(log_expected, 20))))


def _assign_folds(sample: DataFrame) -> DataFrame:
    """Deduplicate the sample and add ``family`` and a cross-validation ``fold`` derived from it.

    ``family`` is a MinHash of word bigrams, so most near-duplicates land in the same fold.
    """

    def min_bigram_hash(tokens: Column) -> Column:
        bigram_hashes = transform(
            indices(size(tokens)), lambda i: xxhash64(tokens[i], get(tokens, i + 1))
        )
        return zeroifnull(array_min(bigram_hashes))

    deduplicated = fan_out(sample, "doc_id").distinct()
    with_family = deduplicated.withColumn(
        "family", bind(_token_column(), min_bigram_hash)
    )
    return materialize(
        with_family.withColumn("fold", pmod("family", lit(_N_FOLDS))), "examples"
    )


def _fit_lexicons(examples: DataFrame, max_terms: int) -> list[Lexicon]:
    """Fit one lexicon per held-out fold, followed by one on all examples.

    Words are counted once per near-duplicate family. Otherwise a heavily duplicated toxic text
    would make all of its rare words look toxic.
    """
    cell = (2 * col("fold") + col("label")).alias("cell")
    count_cols = [f"n_{i}" for i in range(2 * _N_FOLDS)]
    word = explode(array_distinct(_token_column())).alias("word")
    by_word = examples.select("family", cell, word).distinct().groupBy("word")
    word_counts = by_word.agg(
        *(count_if(col("cell") == i).alias(c) for i, c in enumerate(count_cols))
    )
    word_counts = materialize(word_counts, "word-counts")
    n_words, *totals = word_counts.agg(
        F.count("*"), *(zeroifnull(F.sum(c)) for c in count_cols)
    ).first()
    totals = np.reshape(totals, (_N_FOLDS, 2))
    if not totals.sum(axis=0).all():
        return [Lexicon({})] * (_N_FOLDS + 1)

    candidates = _select_candidate_terms(
        word_counts, count_cols, totals[:, 1].sum() / totals.sum(), max_terms
    )
    terms = np.array(candidates["term"].to_pylist(), object)
    counts = np.stack([candidates[c].to_numpy() for c in count_cols], axis=1).reshape(
        -1, _N_FOLDS, 2
    )
    train_masks = [np.arange(_N_FOLDS) != held_out for held_out in range(_N_FOLDS + 1)]
    return [
        _select_significant_terms(
            terms, counts[:, mask].sum(axis=1), totals[mask].sum(axis=0), n_words
        )
        for mask in train_masks
    ]


def _select_candidate_terms(
    word_counts: DataFrame, count_cols: list[str], toxic_fraction: float, max_terms: int
) -> pa.Table:
    """Return counts for the words and stems most overrepresented in toxic documents."""
    word = col("word")
    stems = [
        when(F.length(word) >= n, concat(substring(word, 1, n), lit(STEM_MARK)))
        for n in STEM_LENGTHS
    ]
    terms = word_counts.select(
        explode(array_compact(array(word, *stems))).alias("term"), *count_cols
    )
    term_counts = terms.groupBy("term").agg(*(F.sum(c).alias(c) for c in count_cols))
    n_toxic = sum(map(col, count_cols[1::2]))
    n_total = sum(map(col, count_cols))
    residual = (n_toxic - n_total * toxic_fraction) / sqrt(n_total)
    return (
        term_counts.where(residual > 1)
        .orderBy(desc(residual), "term")
        .limit(max_terms)
        .toArrow()
    )


def _select_significant_terms(
    terms: np.ndarray, counts: np.ndarray, totals: np.ndarray, n_tests: int
) -> Lexicon:
    """Build a lexicon from the terms with high log-odds that pass a likelihood-ratio test."""
    if not totals.all():
        return Lexicon({})
    class_priors = totals / totals.sum()
    log_clean, log_toxic = np.log(
        (counts + _PRIOR_COUNT * class_priors) / class_priors
    ).T
    expected = counts.sum(axis=1, keepdims=True) * class_priors
    log_ratio = (
        counts * np.log(np.maximum(counts, 1) / np.maximum(expected, 1e-9))
    ).sum(axis=1)
    is_significant = (log_toxic - log_clean >= _MIN_LOG_ODDS) & (
        log_ratio >= math.log(n_tests)
    )
    excluded_stems = _find_overgeneral_stems(
        dict(zip(terms[is_significant], counts[is_significant, 1]))
    )
    scored_terms = zip(
        terms[is_significant], (log_toxic - log_clean)[is_significant].tolist()
    )
    return Lexicon(
        {
            term: log_odds
            for term, log_odds in scored_terms
            if term not in excluded_stems
        }
    )


def _find_overgeneral_stems(toxic_counts: dict[str, int]) -> set[str]:
    """Return stems dominated by one longer term, which would wrongly flag unseen words."""
    return {
        stem
        for term, count in toxic_counts.items()
        for stem in (term[:length] + STEM_MARK for length in STEM_LENGTHS)
        if stem != term
        and count >= _DOMINANT_TERM_RATIO * toxic_counts.get(stem, math.inf)
    }


def _background_log_odds(examples: DataFrame, lexicon: Lexicon) -> float:
    """Estimate the log-odds of a token that matches no lexicon term."""

    def count_tokens(texts: pa.Array) -> list[tuple]:
        characters, starts, ends, token_offsets = _tokenize(texts)
        is_unmatched = lexicon.token_scores(characters, starts, ends) == 0
        return list(zip(row_sums(is_unmatched, token_offsets), np.diff(token_offsets)))

    counts = make_text_udf(count_tokens, "struct<plain: bigint, total: bigint>")(
        col("text")
    )
    unmatched_rate = (F.sum("counts.plain") + 1) / (F.sum("counts.total") + 1)
    token_counts = examples.select("label", counts.alias("counts"))
    rate_by_label = dict(token_counts.groupBy("label").agg(unmatched_rate).collect())
    return min(
        math.log(rate_by_label.get(1, 1) / rate_by_label.get(0, 1)), lexicon.background
    )


def _score_out_of_fold(examples: DataFrame, fold_lexicons: list[Lexicon]) -> list[dict]:
    """Return each example's ``label``, ``n_tokens`` and out-of-fold segment ``scores``."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fold, lexicon in enumerate(fold_lexicons):
                rows = batch.filter(pc.equal(batch["fold"], fold))
                scans = list(lexicon.scan(rows["text"]))
                token_counts = pa.array([n_tokens for n_tokens, _ in scans], pa.int64())
                scores = [[score for *_, score in segments] for _, segments in scans]
                result_arrays = [token_counts, pa.array(scores, pa.list_(pa.float64()))]
                yield pa.record_batch(
                    [rows["doc_id"], rows["label"], *result_arrays], names=names
                )

    names = ["doc_id", "label", "n_tokens", "scores"]
    schema = "doc_id bigint, label int, n_tokens bigint, scores array<double>"
    sanitized = examples.withColumn("text", make_valid_utf8("text"))
    return (
        sanitized.mapInArrow(score_batches, schema)
        .toArrow()
        .sort_by("doc_id")
        .to_pylist()
    )


def _calibrate_model(lexicon: Lexicon, scans: list[dict]) -> ToxicityModel:
    # Fit the rate at the median segment score in clean texts, which is robust to label noise.
    clean_scans = [scan for scan in scans if not scan["label"]]
    clean_scores = [
        _MIN_LOG_ODDS,
        *(score for scan in clean_scans for score in scan["scores"]),
    ]
    n_tokens = 1 + sum(scan["n_tokens"] for scan in clean_scans)
    log_rate = math.log(len(clean_scores) / 2 / n_tokens) + float(
        np.median(clean_scores)
    )
    surprisals = [
        sum(_surprisal(x, s["n_tokens"], log_rate) for x in s["scores"]) for s in scans
    ]
    coefs = _fit_logistic_regression(
        np.log1p(surprisals), np.array([scan["label"] for scan in scans])
    )
    return ToxicityModel(lexicon, log_rate, *coefs)


def _fit_logistic_regression(
    feature: np.ndarray, labels: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic regression with a weak prior by Newton's method; return (intercept, slope)."""
    design = np.stack([np.ones(len(feature)), feature], axis=1)

    def loss(coefs: np.ndarray) -> float:
        logits = design @ coefs
        penalty = _PRIOR_WEIGHT / 2 * np.square(coefs - _PRIOR_COEFFICIENTS).sum()
        return (np.logaddexp(0, logits) - labels * logits).sum() + penalty

    coefs = _PRIOR_COEFFICIENTS
    while True:
        predicted = _sigmoid(design @ coefs)
        gradient = design.T @ (predicted - labels) + _PRIOR_WEIGHT * (
            coefs - _PRIOR_COEFFICIENTS
        )
        hessian = (design.T * (predicted * (1 - predicted))) @ design
        step = np.linalg.solve(hessian + _PRIOR_WEIGHT * np.eye(2), gradient)
        while loss(coefs - step) >= loss(coefs):
            step /= 2
            if np.abs(step).max() < 1e-8:
                return float(coefs[0]), max(float(coefs[1]), 0.0)
        coefs = coefs - step
