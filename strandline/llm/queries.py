"""Queries that run each corpus operator with standard settings, given a session and data directory.

The directory contains ``documents.parquet`` (``doc_id``, ``text``, ``lang``, ``source``,
``n_chars``), ``labels.parquet`` (``doc_id``, ``quality``, ``toxic``) and ``benchmark.parquet``
(``item_id``, ``text``). Every query returns one row per document. The classifiers exclude one in
five documents from training and mark them ``held_out`` for evaluation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, octet_length, sha2, size

from strandline.llm.corpus import is_held_out, read_corpus_table, text_or_empty
from strandline.llm.decontamination import flag_contaminated
from strandline.llm.fuzzy_lines import dedupe_lines
from strandline.llm.language import fit_language_model, label_languages
from strandline.llm.mixing import MixPlan, plan_mix
from strandline.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from strandline.llm.quality_model import fit_quality_model, score_quality
from strandline.llm.quality_rules import screen_by_rules
from strandline.llm.repeated_spans import remove_repeated_spans
from strandline.llm.toxicity import fit_toxicity, score_toxicity

TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.3


def plan_default_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 150% of the corpus's words, cycling source weights 3, 1, 2, up to two epochs."""
    return plan_mix(docs, weights=(3, 1, 2), budget=1.5, max_epochs=2)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels of the documents that are not held out."""
    return read_corpus_table(spark, data_dir, "labels").where(~is_held_out())


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count in the default mix, with its source's size and target."""
    return plan_default_mix(_read_documents(spark, data_dir)).documents


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and the passages that explain it."""
    docs = _read_documents(spark, data_dir)
    scored = score_toxicity(docs, fit_toxicity(docs, training_labels(spark, data_dir)))
    return scored.select(*_prediction_columns(TOXICITY_THRESHOLD), "passages")


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen documents with rules calibrated to at most 5% false rejections per language."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return screen_by_rules(_read_documents(spark, data_dir), labels).verdicts


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates at a Jaccard similarity of at least 0.85 over five-word shingles."""
    return near_duplicate_groups(
        _read_documents(spark, data_dir), SimilarityConfig(threshold=0.85)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and the spans where it switches language."""
    docs = _read_documents(spark, data_dir)
    labelled = label_languages(docs, fit_language_model(docs.where(~is_held_out())))
    return labelled.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "spans"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with near-duplicates of earlier lines removed."""
    deduplicated = dedupe_lines(_read_documents(spark, data_dir))
    return deduplicated.select("doc_id", "n_lines", "n_removed", "text")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is of good quality."""
    docs = _read_documents(spark, data_dir)
    scored = score_quality(
        docs, fit_quality_model(docs, training_labels(spark, data_dir))
    )
    return scored.select(*_prediction_columns(QUALITY_THRESHOLD))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag and list the benchmark items each document leaks, verbatim or with changed values."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    flagged = flag_contaminated(_read_documents(spark, data_dir), benchmark)
    return flagged.select("doc_id", "contaminated", "leaks")


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; return counts and a hash of the rest."""
    n_bytes = octet_length(text_or_empty()).cast("bigint")
    return remove_repeated_spans(_read_documents(spark, data_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _prediction_columns(threshold: float) -> list[Column | str]:
    predicted = (col("score") >= threshold).cast("int")
    return [
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    ]
