"""Five-stage pipeline that builds a training corpus from raw documents using ``strandline.llm``.

Each stage takes the Spark session, the previous stage's output, and the dataset directory.
All but the last preserve the input schema. Null and empty texts pass the filters and are dropped
by the mixing stage, which also deduplicates rows; see the individual operators for details.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from strandline.llm.corpus import read_corpus_table
from strandline.llm.decontamination import drop_contaminated
from strandline.llm.fuzzy_lines import drop_repeated_lines
from strandline.llm.mixing import build_mixed_corpus
from strandline.llm.near_duplicates import drop_near_duplicates
from strandline.llm.queries import TOXICITY_THRESHOLD, training_labels, plan_default_mix
from strandline.llm.toxicity import filter_toxic_docs, fit_toxicity
from strandline.workspace import release, stores_result


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    return filter_toxic_docs(
        docs, fit_toxicity(docs, training_labels(spark, sf_dir)), TOXICITY_THRESHOLD
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines and drop documents that have no lines left."""
    return drop_repeated_lines(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that leak a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the ordered training corpus, with one row for each time a document is sampled."""
    return build_mixed_corpus(docs, plan_default_mix(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents, materializing each result as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs, previous_docs = stores_result(stage)(spark, docs, sf_dir), docs
        release(previous_docs)
    return docs
