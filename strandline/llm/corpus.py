"""Shared helpers for corpus operators: table reads, tokenisation, labelled samples and joins."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    regexp_extract_all,
    sequence,
    when,
    xxhash64,
)

from strandline.operators.sieve import apply_bloom_filter
from strandline.session import apply_defaults

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Keep batches small: several copies of each are held between the JVM and the Python worker.
_TEXT_CONF_DEFAULTS = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``benchmark`` table from a dataset directory.

    Also sets the session's Arrow batch size to suit text, unless the user has configured it.
    """
    apply_defaults(spark, _TEXT_CONF_DEFAULTS)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def indices(count: Column) -> Column:
    """Return the array of integers in ``[0, count)``, which is empty unless ``count`` > 0."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def select_with_doc_id(docs: DataFrame, *columns: str | Column) -> DataFrame:
    """Select ``doc_id`` as a long plus ``columns``, dropping rows with a null id."""
    return docs.where(col("doc_id").isNotNull()).select(
        col("doc_id").cast("bigint"), *columns
    )


def join_texts(df: DataFrame, docs: DataFrame) -> DataFrame:
    """Join ``text`` onto ``df`` by ``doc_id``; a Bloom filter avoids shuffling unneeded texts."""
    key = xxhash64("doc_id")
    return apply_bloom_filter(
        select_with_doc_id(docs, "text"), key, df.select(key)
    ).join(df, "doc_id")


def join_results(
    docs: DataFrame, results_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``results_df`` onto ``docs`` by ``doc_id``, replacing columns with the same names."""
    result_columns = [name for name in results_df.columns if name != "doc_id"]
    return docs.drop(*result_columns).join(results_df, "doc_id", how)


def unique_column_name(docs: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``docs``."""
    existing_names = {column.lower() for column in docs.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(docs: DataFrame, struct_col: Column, *fields: str) -> DataFrame:
    """Add a struct's ``fields`` as top-level columns, without needing an extra column name."""
    struct_name = fields[0]
    struct_df = docs.withColumn(struct_name, struct_col)
    return struct_df.withColumns({field: col(struct_name)[field] for field in fields})


def is_held_out(folds: int = 5) -> Column:
    """Return whether a document is in the holdout set (one in ``folds``), not used for training."""
    return crc32(col("doc_id").cast("string").cast("binary")) % folds == 0


def binary_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``. Nulls are ignored and conflicts resolve to 1."""
    labelled_df = select_with_doc_id(
        labels, col(column).cast("boolean").cast("int").alias("label")
    ).dropna()
    return labelled_df.groupBy("doc_id").agg(F.max("label").alias("label"))


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, column: str, max_docs: int
) -> DataFrame:
    """Sample the labelled documents with the lowest id hashes: ``doc_id``, ``text``, ``label``."""
    matched_df = binary_labels(labels, column).join(
        select_with_doc_id(docs), "doc_id", "left_semi"
    )
    sample_df = matched_df.orderBy(xxhash64("doc_id"), "doc_id").limit(max_docs)
    return select_with_doc_id(docs, text_or_empty().alias("text")).join(
        broadcast(sample_df), "doc_id"
    )
