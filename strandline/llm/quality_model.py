"""An interpretable quality classifier built from lookup tables over surface text features.

See ``additive`` for the model. ``model.tables[(n,)]`` holds the log-odds contribution of each bin
of ``FEATURES[n]``.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from strandline.functions.buffers import row_sums
from strandline.llm.additive import AdditiveModel, fit_additive_model
from strandline.llm.characters import Characters, make_text_udf
from strandline.llm.corpus import sample_labelled_docs

FEATURES = (
    "n_words",
    "word_length",
    "words_per_line",
    "capital_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
    "short_word_share",
    "sentence_end_share",
    "echo_share",
    "word_variety",
    "top_word_share",
    "repeated_trigram_share",
    "duplicate_line_share",
)

_SENTENCE_ENDS = ".!?…。！？"
_PUNCTUATION = _SENTENCE_ENDS + ",;:'\"()-–—‘’“”«»¿¡、，"


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = 30_000,
    n_pairs: int = 6,
) -> AdditiveModel:
    """Train on the full text of up to ``max_examples`` documents labelled 0 or 1 in ``labels``.

    Features, not texts, are collected to the driver. Null labels are ignored. With no training
    examples, the model scores every text 0.5.
    """
    features_udf = make_text_udf(
        lambda texts: list(extract_text_features(texts)), "array<double>"
    )
    sample = sample_labelled_docs(docs, labels, label, max_examples)
    features_df = sample.select(
        "doc_id", "label", features_udf(col("text")).alias("features")
    )
    examples = features_df.distinct().toArrow().sort_by("doc_id")
    features = examples["features"].combine_chunks().flatten().to_numpy()
    return fit_additive_model(
        features.reshape(-1, len(FEATURES)), examples["label"].to_numpy(), n_pairs
    )


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add or replace the ``score`` column with the predicted probability of label 1.

    Null and empty texts have all-zero features, and long texts are not truncated. Rows are scored
    independently, including duplicates and rows with a null id. A value on a bin boundary falls
    in the lower bin.
    """
    score_udf = make_text_udf(
        lambda texts: model.probabilities(extract_text_features(texts)), "double"
    )
    return docs.withColumn("score", score_udf(col("text")))


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text and one column per entry in ``FEATURES``."""
    characters = Characters(texts)
    is_space = characters.where(np.strings.isspace)
    starts, ends, word_offsets = characters.runs(~is_space)
    word_hashes = characters.hashes(starts, ends)
    n_words = np.diff(word_offsets)
    n_chars = row_sums(ends - starts, word_offsets)

    def char_mask(charset: str) -> np.ndarray:
        return characters.where(
            lambda alphabet: np.strings.find(charset, alphabet) >= 0
        )

    def char_fraction(mask: np.ndarray) -> np.ndarray:
        counts = np.diff(np.searchsorted(np.flatnonzero(mask), characters.offsets))
        return counts / np.maximum(n_chars, 1)

    def per_word(counts: np.ndarray) -> np.ndarray:
        return counts / np.maximum(n_words, 1)

    is_punctuation = char_mask(_PUNCTUATION)
    is_non_symbol = is_space | is_punctuation | characters.where(np.strings.isalnum)
    repetition_stats = np.array(
        [
            _word_repetition_stats(word_hashes[start:end])
            for start, end in zip(word_offsets, word_offsets[1:])
        ]
    )
    n_adjacent_repeats, n_distinct, top_word_count, n_repeated_trigrams = (
        repetition_stats.T
    )
    n_lines, n_duplicate_lines = np.array(list(map(_line_counts, texts.to_pylist()))).T
    features = {
        "n_words": n_words,
        "word_length": per_word(n_chars),
        "words_per_line": n_words / np.maximum(n_lines, 1),
        "capital_share": char_fraction(characters.where(np.strings.isupper)),
        "digit_share": char_fraction(characters.where(np.strings.isdigit)),
        "punctuation_share": char_fraction(is_punctuation),
        "symbol_share": char_fraction(~is_non_symbol),
        "short_word_share": per_word(row_sums(ends - starts <= 3, word_offsets)),
        "sentence_end_share": per_word(
            row_sums(char_mask(_SENTENCE_ENDS)[ends - 1], word_offsets)
        ),
        "echo_share": per_word(n_adjacent_repeats),
        "word_variety": np.log1p(n_distinct) / np.log(n_words + 2),
        "top_word_share": per_word(top_word_count),
        "repeated_trigram_share": per_word(n_repeated_trigrams),
        "duplicate_line_share": n_duplicate_lines / np.maximum(n_lines, 1),
    }
    return np.stack([features[name] for name in FEATURES], axis=1)


def _word_repetition_stats(word_hashes: np.ndarray) -> tuple[int, int, int, int]:
    """Count adjacent repeats, distinct words, top-word occurrences and repeated trigrams."""

    def count_adjacent_repeats(values: np.ndarray) -> int:
        return np.count_nonzero(values[1:] == values[:-1])

    counts = np.unique(word_hashes, return_counts=True)[1]
    trigrams = np.sort(
        word_hashes[:-2]
        + np.uint64(3) * word_hashes[1:-1]
        + np.uint64(9) * word_hashes[2:]
    )
    return (
        count_adjacent_repeats(word_hashes),
        len(counts),
        counts.max(initial=0),
        count_adjacent_repeats(trigrams),
    )


def _line_counts(text: str) -> tuple[int, int]:
    counts = Counter(filter(str.strip, text.split("\n")))
    return counts.total(), counts.total() - len(counts)
