"""Tests for the built-in corpus queries and the corpus pipeline on a sample dataset."""

import hashlib
import os
import random
import zlib
from collections import Counter
from pathlib import Path

import duckdb
import pytest

import corpus_pipeline
from strandline.llm import queries
from strandline.llm.statements import NEAR_DUPLICATE_COMPONENTS
from strandline.workspace import materialize
from tests.llm.test_repeated_spans import reference_span_removal
from tests.llm.texts import EDGE_CASE_TEXTS, by_id, documents, words
from tests.support import Dataset

EXTRA_COLUMNS_SCHEMA = "lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="module")
def texts(folder) -> dict[int, str]:
    return {row.doc_id: row.text for row in Dataset(folder).documents}


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize(
    "query, table, truth, prediction, least",
    [
        (queries.toxicity_scores, "labels", "toxic", "predicted", 0.95),
        (queries.quality_scores, "labels", "quality", "predicted", 0.95),
        (queries.document_languages, "documents", "lang", "lang_pred", 0.98),
    ],
)
def test_held_out_accuracy(
    spark, folder, texts, query, table, truth, prediction, least
):
    predictions = by_id(query(spark, folder))
    assert {doc_id: row.held_out for doc_id, row in predictions.items()} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in texts
    }
    held_out_rows = [
        row
        for row in getattr(Dataset(folder), table)
        if predictions[row.doc_id].held_out
    ]
    n_correct = sum(
        predictions[row.doc_id][prediction] == getattr(row, truth)
        for row in held_out_rows
    )
    assert n_correct >= least * len(held_out_rows)


def test_span_removal_digests_match_reference(spark, folder, texts):
    expected = {
        doc_id: (
            doc_id,
            len(texts[doc_id].encode()),
            sum(end - start for start, end in spans),
            len(spans),
            sha256(kept_bytes),
        )
        for doc_id, (spans, kept_bytes) in reference_span_removal(texts, 50).items()
    }
    assert by_id(queries.repeated_span_removal(spark, folder)) == expected


def test_near_duplicates_match_reference_sql(spark, folder):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/documents.parquet").create_view("documents")
        expected = connection.sql(NEAR_DUPLICATE_COMPONENTS).fetchall()
    assert sorted(queries.near_duplicate_components(spark, folder).collect()) == sorted(
        expected
    )


def collect_stage_results(spark, docs_df, folder: str) -> list:
    results = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], folder), "stage"))
    assert all(result.dtypes == docs_df.dtypes for result in results[:-1])
    return results


def test_each_pipeline_stage_takes_effect(spark, folder, texts):
    dataset = Dataset(folder)
    toxic_ids = {row.doc_id for row in dataset.labels if row.toxic}
    non_toxic_ids = {row.doc_id for row in dataset.labels if not row.toxic}
    # A copy with different line breaks survives line deduplication but not document deduplication.
    tokens = words(random.Random(1), 240)
    reflowed_texts = [
        "\n".join(
            " ".join(tokens[start : start + width]) for start in range(0, 240, width)
        )
        for width in (8, 30)
    ]
    extra_rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in enumerate([*reflowed_texts, *EDGE_CASE_TEXTS], 10**6)
    ]
    rows = [
        *(tuple(vars(row).values()) for row in dataset.documents),
        *extra_rows,
        extra_rows[-1],
    ]
    *filtered_dfs, mixed_df = collect_stage_results(
        spark, documents(spark, rows, EXTRA_COLUMNS_SCHEMA), folder
    )
    _, toxicity_filtered, line_deduped, doc_deduped, decontaminated = map(
        by_id, filtered_dfs
    )

    assert len(toxic_ids & set(toxicity_filtered)) < 0.15 * len(toxic_ids)
    assert len(non_toxic_ids - set(toxicity_filtered)) < 0.02 * len(non_toxic_ids)
    line_counts = Counter(
        line for row in line_deduped.values() for line in (row.text or "").split("\n")
    )
    assert all(
        count == 1 for line, count in line_counts.items() if any(map(str.isalnum, line))
    )
    assert all(
        row.n_chars == len(row.text) for row in line_deduped.values() if row.text
    )
    assert 10**6 in doc_deduped and 10**6 + 1 in set(line_deduped) - set(doc_deduped)
    contaminated_ids = {
        doc_id
        for doc_id, row in doc_deduped.items()
        for item in dataset.benchmark
        if item.text in (row.text or "")
    }
    assert (
        contaminated_ids
        and not contaminated_ids & set(decontaminated)
        and len(decontaminated) > 0.95 * len(doc_deduped)
    )
    sample_counts = Counter(row.doc_id for row in mixed_df.select("doc_id").collect())
    assert set(sample_counts) <= set(decontaminated) and set(
        sample_counts.values()
    ) == {1, 2}


def test_pipeline_runs_on_empty_tables(spark, folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
