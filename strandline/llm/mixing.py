"""Mix sources to target weights with weighted fair queueing, using only DataFrame operations.

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is its
source's cumulative word count up to and including it, divided by the source's target. Sorting by
finish time interleaves the queues, so that every prefix of the stream has the target proportions.
The stream is truncated at the total budget.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from strandline.llm.corpus import (
    join_results,
    select_with_doc_id,
    text_or_empty,
    split_words,
)
from strandline.operators.layout import get_parallelism
from strandline.operators.skew import (
    with_row_number,
    with_range_partitioned_running_total,
    with_running_total,
    salted_join,
)
from strandline.workspace import materialize, stores_result

Weights = Mapping[str | None, float] | Sequence[float]

_SECTIONS_PER_TASK = 4


class MixPlan(NamedTuple):
    """A sampling plan for a mix, without the document text.

    ``documents`` has one row per document: ``doc_id``, ``size`` in words, ``source_size``, the
    source's ``target``, ``taken`` (words sampled, including repeats) and ``source``. ``stream`` has
    one row per sampled occurrence: ``doc_id``, ``epoch`` and ``words_before`` (its word offset).
    """

    documents: DataFrame
    stream: DataFrame


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> MixPlan:
    """Plan a stream of ``budget`` times the corpus word count, split across sources by weight.

    ``weights`` maps each ``source`` to its weight, defaulting to 0. A sequence of weights is
    assigned round-robin to the sources in code point order. Null counts as a source and sorts last.
    Each target is capped at ``max_epochs`` times the source's size, and the excess is redistributed
    to the other sources by weight.

    Documents are never split, so a source misses its target by about one short document. Documents
    without words are never sampled, rows with a null id are dropped, and duplicate rows count once.
    The mix is deterministic for a given input and ``seed``, regardless of partitioning: ties in
    finish time are broken by ``doc_id``. Other columns are ignored. Empty input gives an empty mix.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(weight_values) < 0 or budget < 0 or max_epochs < 1:
        raise ValueError(
            "a mix needs weights and a budget of at least 0, and at least one epoch"
        )
    doc_sizes = _with_targets(docs, weights, budget, max_epochs)
    stream = _fair_queue(doc_sizes, budget * _total_size(doc_sizes), max_epochs, seed)
    sample_counts = stream.groupBy("doc_id").count()
    documents = doc_sizes.join(sample_counts, "doc_id", "left").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * zeroifnull("count")).alias("taken"),
        "queue.source",
    )
    return MixPlan(documents, stream)


def build_mixed_corpus(docs: DataFrame, mix: MixPlan) -> DataFrame:
    """Return the documents in stream order, with ``epoch`` and ``words_before`` added.

    Input rows are deduplicated by ``doc_id``, keeping an arbitrary row for each id.
    """
    return join_results(docs.dropDuplicates(["doc_id"]), mix.stream, "inner").orderBy(
        "words_before"
    )


def _total_size(sized: DataFrame) -> int:
    return sized.agg(F.sum("size")).first()[0] or 0


@stores_result
def _with_targets(
    docs: DataFrame, weights: Weights, budget: float, max_epochs: int
) -> DataFrame:
    # Wrapping the source in a struct makes the join key null-safe.
    source = col("source").cast("string")
    queue = struct(source.isNull().alias("is_last"), source.alias("source"))
    size = F.size(split_words(text_or_empty())).cast("bigint")
    doc_sizes = select_with_doc_id(
        docs, struct(queue.alias("queue"), size.alias("size")).alias("entry")
    )
    deduplicated = (
        doc_sizes.groupBy("doc_id")
        .agg(F.min("entry").alias("entry"))
        .select("doc_id", "entry.*")
    )
    doc_sizes = materialize(deduplicated, "sizes")
    sources = _with_weights(
        doc_sizes.groupBy("queue").agg(F.sum("size").alias("source_size")), weights
    )
    sources = materialize(
        sources.withColumn("cap", max_epochs * col("source_size")), "sources"
    )
    words_per_weight = _solve_words_per_weight(
        sources.where(col("weight") > 0), budget * _total_size(doc_sizes)
    )
    target = when(
        col("weight") > 0, least("cap", words_per_weight * col("weight"))
    ).otherwise(0.0)
    targets = sources.select("queue", "source_size", target.alias("target"))
    return salted_join(doc_sizes, targets, ["queue"])


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        rows = [(name, float(weight)) for name, weight in weights.items()]
        weights_df = sources.sparkSession.createDataFrame(
            rows, "name string, weight double"
        )
        joined = sources.join(
            weights_df, col("queue.source").eqNullSafe(col("name")), "left"
        )
        return joined.drop("name").fillna(0.0, "weight")
    weight_index = ((col("rank") - 1) % len(weights)).cast("int")
    ranked = with_row_number(sources, [], ["queue"], "rank")
    return ranked.withColumn(
        "weight", lit(list(map(float, weights)))[weight_index]
    ).drop("rank")


def _solve_words_per_weight(sources: DataFrame, words: float) -> float:
    """Solve for the words per unit of weight at which the capped targets sum to ``words``.

    Uses water-filling: each iteration redistributes the excess from capped sources, until no
    further source reaches its cap.
    """
    level = 0.0
    while True:
        is_capped = col("cap") <= level * col("weight")
        capped_words, uncapped_weight = sources.agg(
            F.sum(when(is_capped, col("cap"))), F.sum(when(~is_capped, col("weight")))
        ).first()
        if uncapped_weight is None:
            return float("inf")
        next_level = (words - (capped_words or 0)) / uncapped_weight
        if next_level <= level:
            return level
        level = next_level


@stores_result
def _fair_queue(
    sized: DataFrame, words: float, max_epochs: int, seed: int
) -> DataFrame:
    # Split the shuffled order into sections to parallelise the running total of a large source.
    n_sections = _SECTIONS_PER_TASK * get_parallelism(sized.sparkSession)
    queued = (
        sized.where((col("size") > 0) & (col("target") > 0))
        .withColumn("epoch", explode(sequence(lit(0), lit(max_epochs - 1))))
        .withColumn("lot", xxhash64("doc_id", "epoch", lit(seed)))
    )
    section = col("epoch").cast("bigint") * n_sections + pmod("lot", lit(n_sections))
    size = col("size")
    running_total = col("drawn")
    target = col("target")
    shuffled = with_running_total(
        queued, ["queue"], ["lot", "doc_id"], section, size, "drawn"
    )
    # From the first document that exceeds the target onward, sort shortest first to fill the gap.
    sort_key = when(running_total <= target, running_total).otherwise(
        ceil(target) + size
    )
    shuffled = materialize(shuffled.withColumn("turn", sort_key), "shuffled")
    cumulative = with_range_partitioned_running_total(
        shuffled, ["queue"], ["epoch", "turn", "doc_id"], size, "sent"
    )
    finish_time = col("sent") / target
    scheduled = materialize(
        cumulative.select("doc_id", "epoch", "size", finish_time.alias("finish")),
        "queues",
    )
    merged = with_range_partitioned_running_total(
        scheduled, [], ["finish", "doc_id", "epoch"], size, "words"
    )
    return merged.where(col("words") <= words).select(
        "doc_id", "epoch", (col("words") - col("size")).alias("words_before")
    )
