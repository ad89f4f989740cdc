"""Word-level language identification with support for code-switched text.

A linear-chain conditional random field (CRF) labels each word using its affixes, its character
n-grams and its entry in a learned lexicon. Learned transition weights favour keeping consecutive
words in the same language. The model is trained on synthetic code-switched sequences built from
labelled documents. A text's language is the one with the highest total probability over its words.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    length,
    lit,
    make_valid_utf8,
    pmod,
    substr,
    xxhash64,
)

from strandline.functions.buffers import row_sums
from strandline.llm.characters import Characters, expand_counts, make_text_udf
from strandline.llm.corpus import select_with_doc_id, with_struct_fields
from strandline.llm.crf import TokenSequences, LinearChainCRF, fit_crf
from strandline.operators.skew import with_group_aggregates
from strandline.workspace import materialize, temporary_tables

UNDETERMINED = "und"

_AFFIX_LENGTHS = (1, 2, 3)
_NGRAM_LENGTHS = (2, 4)
_MAX_RUN_WORDS = 40
_RUNS_PER_SEQUENCE = 3
_RUNS_PER_BATCH = 300
_MIN_STEPS = 60
_EPOCHS = 3
_LABEL_CHUNK_BYTES = 8 << 20

_PREDICTION_SCHEMA = (
    "struct<lang_pred: string, score: double, "
    "spans: array<struct<lang: string, start: bigint, end: bigint>>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """The learned ``languages`` and a CRF (``field``) with one label per language."""

    languages: tuple[str, ...]
    field: LinearChainCRF


def fit_language_model(
    docs: DataFrame,
    label: str = "lang",
    max_examples: int = 4000,
    example_chars: int = 500,
    feature_bits: int = 18,
) -> LanguageModel:
    """Fit a model on at most ``max_examples`` excerpts of ``example_chars`` characters each.

    The sample is roughly balanced across languages, so that rare ones are learned too. Documents
    with no label or no letters are skipped; if none remain, every text is labelled undetermined.
    """
    with temporary_tables():
        excerpts = _sample_excerpts(docs, label, max_examples, example_chars)
    languages = tuple(sorted(set(excerpts["language"].to_pylist())))
    label_ids = pc.index_in(
        excerpts["language"], pa.array(languages, pa.string())
    ).to_pylist()
    batches = _build_code_switched_batches(
        excerpts["text"].to_pylist(), label_ids, 1 << feature_bits
    )
    n_steps = max(_EPOCHS * len(batches), _MIN_STEPS)
    crf = fit_crf(batches, max(len(languages), 1), 1 << feature_bits, n_steps)
    return LanguageModel(languages, crf)


def label_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its ``score`` and the ``spans`` of words in each language.

    The score is the expected fraction of the text's words in the predicted language. A span has
    ``lang``, plus ``start`` and ``end`` offsets in code points. A text that is null or has no
    letters is labelled 'und', with score 0 and no spans. Ties go to the first language in code
    point order. Each text is decoded as one sequence, regardless of length. Rows are labelled
    independently, including duplicates and rows with a null id. The three columns overwrite
    existing columns with the same names.
    """

    def predict_batch(texts: pa.Array) -> list[tuple]:
        characters = Characters.in_lower_case(texts)
        starts, ends, sequences = _build_word_sequences(
            characters, model.field.weights.shape[1]
        )
        marginals = model.field.marginals(sequences)
        totals = np.stack(
            [row_sums(probs, sequences.bounds) for probs in marginals.T], axis=1
        )
        word_labels = marginals.argmax(axis=1)
        span_bounds = np.union1d(
            np.flatnonzero(np.diff(word_labels)) + 1, sequences.bounds
        )
        first_spans = np.searchsorted(span_bounds, sequences.bounds)

        def predict_text(index: int, n_words: int) -> tuple:
            if not (n_words and model.languages):
                return UNDETERMINED, 0.0, []
            bounds = span_bounds[first_spans[index] : first_spans[index + 1] + 1]
            offsets = characters.offsets
            spans = [
                (
                    model.languages[word_labels[a]],
                    starts[a] - offsets[index],
                    ends[b - 1] - offsets[index],
                )
                for a, b in zip(bounds, bounds[1:])
            ]
            best_label = totals[index].argmax()
            return (
                model.languages[best_label],
                min(totals[index, best_label] / n_words, 1.0),
                spans,
            )

        return [predict_text(*args) for args in enumerate(np.diff(sequences.bounds))]

    predict_udf = make_text_udf(
        predict_batch,
        _PREDICTION_SCHEMA,
        _LABEL_CHUNK_BYTES // max(len(model.languages), 8),
    )
    return with_struct_fields(
        docs, predict_udf(col("text")), "lang_pred", "score", "spans"
    )


def _sample_excerpts(
    docs: DataFrame, label: str, max_examples: int, example_chars: int
) -> pa.Table:
    id_hash = xxhash64("doc_id")
    valid_docs = select_with_doc_id(
        docs, col(label).cast("string").alias("language"), "text"
    )
    valid_docs = valid_docs.where(
        col("language").isNotNull() & col("text").rlike(r"\p{L}")
    )
    ids = materialize(
        valid_docs.select("doc_id", "language").distinct(), "labelled-ids"
    )
    with_counts = with_group_aggregates(
        ids, ["language"], count("*").alias("n_documents")
    )
    expected_rank = (id_hash / 2.0**64 + 0.5) * col("n_documents")
    sampled_ids = (
        with_counts.orderBy(expected_rank, *ids.columns)
        .limit(max_examples)
        .select(*ids.columns)
    )
    start = 1 + pmod(id_hash, greatest(length("text") - example_chars + 1, lit(1)))
    excerpt = make_valid_utf8(substr("text", start.cast("int"), lit(example_chars)))
    sample = (
        valid_docs.join(broadcast(sampled_ids), sampled_ids.columns)
        .withColumn("text", excerpt)
        .distinct()
    )
    return sample.toArrow().sort_by([(name, "ascending") for name in sample.columns])


def _build_code_switched_batches(
    texts: list[str], labels: list[int], n_features: int
) -> list[tuple[TokenSequences, np.ndarray]]:
    """Build batches of code-switched sequences by concatenating word runs from different texts."""
    rng = np.random.default_rng(0)
    runs = []
    for text, label in zip(texts, labels):
        words = text.split()
        while words:
            run_length = rng.integers(1, _MAX_RUN_WORDS, endpoint=True)
            runs.append((" ".join(words[:run_length]), label))
            words = words[run_length:]
    rng.shuffle(runs)
    batches = []
    for start in range(0, len(runs), _RUNS_PER_BATCH):
        run_texts, run_labels = zip(*runs[start : start + _RUNS_PER_BATCH])
        *_, sequences = _build_word_sequences(
            Characters.in_lower_case(pa.array(run_texts)), n_features
        )
        word_labels = np.repeat(run_labels, np.diff(sequences.bounds))
        merged_bounds = np.unique(
            np.append(sequences.bounds[::_RUNS_PER_SEQUENCE], sequences.bounds[-1])
        )
        if len(word_labels):
            batches.append((sequences._replace(bounds=merged_bounds), word_labels))
    return batches


def _build_word_sequences(
    characters: Characters, n_features: int
) -> tuple[np.ndarray, np.ndarray, TokenSequences]:
    """Tokenise texts into runs of letters; return their starts, ends and one sequence per text."""
    starts, ends, bounds = characters.runs(characters.where(np.strings.isalpha))
    lexicon = pa.array(characters.hashes(starts, ends)).dictionary_encode()
    token_types = lexicon.indices.to_numpy()
    type_ids = np.arange(len(lexicon.dictionary))
    type_starts, type_ends = np.empty((2, len(type_ids)), np.int64)
    type_starts[token_types], type_ends[token_types] = starts, ends
    feature_types, features = [], []

    def add_features(word_ids: np.ndarray, hashes: np.ndarray) -> None:
        feature_types.append(word_ids)
        features.append((hashes & np.uint64(n_features - 1)).view(np.int64))

    add_features(type_ids, lexicon.dictionary.to_numpy())
    for size in _AFFIX_LENGTHS:
        add_features(
            type_ids,
            characters.hashes(
                type_starts,
                np.minimum(type_starts + size, type_ends),
                len(feature_types),
            ),
        )
        add_features(
            type_ids,
            characters.hashes(
                np.maximum(type_ends - size, type_starts), type_ends, len(feature_types)
            ),
        )
    for size in _NGRAM_LENGTHS:
        word_ids, positions = expand_counts(
            np.maximum(type_ends - type_starts - size + 1, 0)
        )
        positions += type_starts[word_ids]
        add_features(
            word_ids, characters.hashes(positions, positions + size, len(feature_types))
        )
    return (
        starts,
        ends,
        TokenSequences(
            bounds, token_types, np.concatenate(feature_types), np.concatenate(features)
        ),
    )
