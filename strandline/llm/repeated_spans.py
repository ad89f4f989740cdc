"""Exact substring deduplication across documents, using a distributed suffix sort.

1. Each task samples suffixes from its documents and sorts them into runs; see ``suffix_runs``.
2. Runs are hash-partitioned on the suffixes' leading bytes, front-coded and shuffled.
3. Segments with the same address are merged by a loser tree that skips known common prefixes. In
   the merged run, suffixes that share a window are adjacent.

Windows already known to be duplicates within a run are removed from it before the shuffle, so even
a passage found in a third of all documents is sent only once per run. If there are too many buckets
to split a run into segments of a useful size, steps 2 and 3 repeat, with each level partitioning on
one more digit of the bucket id.
"""

import itertools
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    get,
    length,
    size,
    substr,
    transform,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from strandline.functions.buffers import flatten_strings, find_run_offsets
from strandline.functions.columns import bind
from strandline.llm import suffix_runs
from strandline.llm.characters import sizes_to_offsets
from strandline.llm.corpus import (
    join_results,
    select_with_doc_id,
    indices,
    text_or_empty,
)
from strandline.llm.suffix_runs import Passages, WindowParams, Spans, Suffixes
from strandline.operators.layout import get_parallelism
from strandline.workspace import stores_result

_CHUNK_BYTES = 1 << 17
_SAMPLE_FRACTION = 0.02
_MIN_SAMPLES = 8
_HOT_SLOT_BITS = 24

# Each row holds a run segment or a repeated span; ``address`` identifies the merge it is sent to.
_MESSAGE_SCHEMA = pa.schema(
    {
        "address": pa.int64(),
        "numbers": pa.binary(),
        "letters": pa.binary(),
        "doc_id": pa.int64(),
        "start": pa.int32(),
        "end": pa.int32(),
    }
)


def remove_repeated_spans(
    docs: DataFrame,
    window: int = 50,
    suffixes_per_bucket: int = 200_000,
    max_fan_out: int = 1024,
) -> DataFrame:
    """Remove every ``window``-byte substring that also occurs in a document with a smaller id.

    Matching uses the UTF-8 bytes of the original texts; repeats within one document are kept.
    Adds or replaces two columns: ``removed_spans``, the maximal removed ranges as structs of
    ``start`` and ``end``, and ``kept_bytes``, the remaining bytes, which may split a multi-byte
    character. Nothing is removed from null texts, texts shorter than a window or rows with a null
    id. Long texts are searched in full. Duplicate rows get the same result and are not matched
    against each other. Empty input gives empty output.

    ``suffixes_per_bucket`` bounds task memory and ``max_fan_out`` bounds the number of segments
    per run. Neither affects the result.
    """
    if not (
        16 <= window <= 240 and suffixes_per_bucket > 0 and 1 < max_fan_out <= 1 << 15
    ):
        raise ValueError(
            "need a window of 16 to 240 bytes, and a fan-out of 2 to 32,768"
        )
    spans = _repeated_spans(
        docs, WindowParams(window), suffixes_per_bucket, max_fan_out
    )
    with_spans = join_results(docs, spans).withColumn(
        "removed_spans", coalesce("removed_spans", array())
    )
    kept_bytes = bind(
        text_or_empty().cast("binary"),
        lambda data: _remove_spans(data, col("removed_spans")),
    )
    return with_spans.withColumn("kept_bytes", kept_bytes)


@dataclass(frozen=True)
class _MergeSort:
    """A merge sort over ``n_levels`` shuffles, each splitting a run into ``fan_out`` segments.

    After level n, a partition holds the buckets whose ids share their first n digits. Each
    partition is split into enough shards to keep every merge at the size of one bucket. An
    address encodes both the partition and the shard.
    """

    shape: WindowParams
    n_levels: int
    fan_out: int
    run_size: int
    hot_slots: np.ndarray

    def first_runs(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Build the initial sorted runs from document batches and yield their shuffle messages."""
        suffix_batches = (
            suffix_runs.sample_suffixes(passages, self.shape, self._is_hot)
            for passages in _iter_passages(batches, self.shape.window)
        )
        while run := _take_suffixes(suffix_batches, self.run_size):
            run = suffix_runs.build_sorted_run(run, self.shape)
            yield from self._messages(
                run, 0, hash((int(run.doc[0]), int(run.position[0])))
            )

    def merged(self, messages: pa.Table, level: int) -> pa.Table:
        """Merge all messages sent to one address and return the outgoing messages."""
        segments = messages.select(["numbers", "letters"]).drop_null().to_pydict()
        spans = messages.select(["doc_id", "start", "end"]).drop_null()
        outgoing = [
            self._span_messages(Spans(*(column.to_numpy() for column in spans.columns)))
        ]
        if segments["numbers"]:
            run = suffix_runs.merge_encoded_runs(
                list(zip(*segments.values())), self.shape
            )
            outgoing += self._messages(run, level, messages["address"][0].as_py())
        return pa.Table.from_batches(outgoing)

    def _messages(
        self, run: Suffixes, level: int, shard_key: int
    ) -> Iterator[pa.RecordBatch]:
        spans, unresolved_rows = suffix_runs.find_repeats(run, self.shape)
        yield self._span_messages(spans)
        if level == self.n_levels:
            return
        n_shards = self.fan_out ** (self.n_levels - level - 1)
        buckets = (
            suffix_runs.partition_hashes(run, self.shape)[unresolved_rows]
            % self.fan_out**self.n_levels
        )
        partitions = (buckets // n_shards).astype(np.int64)
        order = np.argsort((partitions % self.fan_out).astype(np.int16), kind="stable")
        rows = unresolved_rows[order]
        offsets = find_run_offsets(partitions[order])
        segments = (
            run.take(rows[start:end]) for start, end in itertools.pairwise(offsets)
        )
        metadata, suffix_bytes = zip(
            *(suffix_runs.front_encode(segment, self.shape) for segment in segments)
        )
        addresses = partitions[order[offsets[:-1]]] * n_shards + shard_key % n_shards
        yield _make_message_batch(
            address=addresses, numbers=metadata, letters=suffix_bytes
        )

    def _span_messages(self, spans: Spans) -> pa.RecordBatch:
        """Forward resolved spans through the remaining levels, distributed evenly by document id."""
        doc_ids, starts, ends = suffix_runs.merge_spans(spans)
        return _make_message_batch(
            address=doc_ids % self.fan_out**self.n_levels,
            doc_id=doc_ids,
            start=starts,
            end=ends,
        )

    def _is_hot(self, seeds: np.ndarray) -> np.ndarray:
        slots = _seed_slots(seeds)
        return np.searchsorted(self.hot_slots, slots) < np.searchsorted(
            self.hot_slots, slots + 1
        )


@stores_result
def _repeated_spans(
    docs: DataFrame, shape: WindowParams, bucket_size: int, max_fan_out: int
) -> DataFrame:
    texts = select_with_doc_id(docs, col("text").cast("binary")).where(
        length("text") >= shape.window
    )
    n_suffixes = (
        2 * (texts.agg(F.sum(length("text"))).first()[0] or 0) / (shape.reach + 2)
    )
    n_tasks = get_parallelism(docs.sparkSession)
    n_buckets = max(math.ceil(n_suffixes / bucket_size), n_tasks)
    n_levels = next(n for n in itertools.count(1) if max_fan_out**n >= n_buckets)
    fan_out = next(n for n in itertools.count(1) if n**n_levels >= n_buckets)
    hot_slots = _find_hot_slots(texts, shape, n_suffixes / n_buckets / 4)
    sorter = _MergeSort(shape, n_levels, fan_out, bucket_size, hot_slots)

    def shuffle_and_merge(messages: DataFrame, level: int) -> DataFrame:
        with_task = messages.withColumn("task", (col("address") % n_tasks).cast("int"))
        grouped = with_task.repartitionById(n_tasks, "task").groupBy("task", "address")
        return grouped.applyInArrow(
            lambda group: sorter.merged(group, level), messages.schema
        )

    # Sort for determinism, so that a retried task emits the same messages.
    sorted_texts = texts.sortWithinPartitions("doc_id")
    messages = sorted_texts.mapInArrow(
        sorter.first_runs, from_arrow_schema(_MESSAGE_SCHEMA)
    )
    for level in range(1, n_levels + 1):
        messages = shuffle_and_merge(messages, level)
    spans_by_doc = (
        messages.select("doc_id", "start", "end")
        .repartition("doc_id")
        .groupBy("doc_id")
    )
    merge_spans_udf = arrow_udf(
        _merge_spans_by_row, "array<struct<start: int, end: int>>"
    )
    span_lists = spans_by_doc.agg(
        collect_list("start").alias("starts"), collect_list("end").alias("ends")
    )
    return span_lists.select(
        "doc_id", merge_spans_udf("starts", "ends").alias("removed_spans")
    )


def _find_hot_slots(
    texts: DataFrame, shape: WindowParams, max_suffixes: float
) -> np.ndarray:
    """Return the hash slots of seeds with over ``max_suffixes`` suffixes, estimated from a sample.

    Hot slots affect only how windows are partitioned. The result's size is bounded by the total
    number of slots.
    """

    def extract_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for passages in _iter_passages(batches, shape.window):
            hashes = suffix_runs.anchors(passages, shape)[1]
            yield pa.record_batch(
                {"seed": hashes.view(np.int64), "slot": _seed_slots(hashes)}
            )

    sampled_seeds = texts.sample(_SAMPLE_FRACTION, seed=1).mapInArrow(
        extract_seeds, "seed bigint, slot int"
    )
    is_hot = col("count") > max(max_suffixes * _SAMPLE_FRACTION, _MIN_SAMPLES)
    hot_slots = (
        sampled_seeds.groupBy("seed", "slot")
        .count()
        .where(is_hot)
        .select("slot")
        .distinct()
    )
    return np.sort(hot_slots.toArrow()["slot"].to_numpy())


def _seed_slots(seeds: np.ndarray) -> np.ndarray:
    return (seeds >> np.uint64(64 - _HOT_SLOT_BITS)).astype(np.int32)


def _iter_passages(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[Passages]:
    """Yield size-bounded batches of passages; each window lies entirely in exactly one passage."""

    def build_passages() -> Passages:
        texts, doc_ids, starts = zip(*buffer)
        offsets = sizes_to_offsets(list(map(len, texts)))
        return Passages(
            np.concatenate(texts), offsets, np.array(doc_ids), np.array(starts)
        )

    buffer, n_bytes = [], 0
    for batch in batches:
        text_bytes, offsets = flatten_strings(batch["text"])
        for doc_id, text in zip(
            batch["doc_id"].to_pylist(), np.split(text_bytes, offsets[1:-1])
        ):
            for start in range(0, len(text) - window + 1, _CHUNK_BYTES):
                buffer.append(
                    (text[start : start + _CHUNK_BYTES + window - 1], doc_id, start)
                )
                n_bytes += len(buffer[-1][0])
                if n_bytes >= _CHUNK_BYTES:
                    yield build_passages()
                    buffer, n_bytes = [], 0
    if buffer:
        yield build_passages()


def _take_suffixes(
    suffix_batches: Iterator[Suffixes], n_needed: int
) -> Suffixes | None:
    buffer = []
    while n_needed > 0 and (suffixes := next(suffix_batches, None)):
        buffer.append(suffixes)
        n_needed -= len(suffixes.doc)
    return suffix_runs.concat_suffixes(buffer) if buffer else None


def _make_message_batch(**columns) -> pa.RecordBatch:
    n_rows = len(columns["address"])
    null_columns = {
        field.name: pa.nulls(n_rows, field.type) for field in _MESSAGE_SCHEMA
    }
    return pa.record_batch(null_columns | columns, _MESSAGE_SCHEMA)


def _merge_spans_by_row(starts: pa.Array, ends: pa.Array) -> pa.Array:
    columns = (starts.value_parent_indices(), starts.flatten(), ends.flatten())
    row_ids, merged_starts, merged_ends = suffix_runs.merge_spans(
        Spans(*(column.to_numpy() for column in columns))
    )
    offsets = np.searchsorted(row_ids, np.arange(len(starts) + 1)).astype(np.int32)
    spans = pa.StructArray.from_arrays(
        [pa.array(merged_starts), pa.array(merged_ends)], ["start", "end"]
    )
    return pa.ListArray.from_arrays(offsets, spans)


def _remove_spans(data: Column, spans: Column) -> Column:
    def extract_gap(index: Column) -> Column:
        start = zeroifnull(get(spans, index - 1).end)
        end = coalesce(get(spans, index).start, length(data))
        return substr(data, start + 1, end - start).cast("string")

    # array_join accepts only strings, but casting to string and back preserves the bytes.
    return array_join(transform(indices(size(spans) + 1), extract_gap), "").cast(
        "binary"
    )
