"""Exactly-once delivery of micro-batches into stored tables."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from strandline.session import apply_defaults
from strandline.sources import filesystem
from strandline.sources.stored import StoredTable

BatchStep = Callable[[DataFrame, int], None]

# Late data is always accepted (no watermark), so state is never evicted and must stay off-heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def foreach_batch_idempotent(
    stream: DataFrame,
    checkpoint: str,
    tables: Sequence[StoredTable],
    write_batch: BatchStep,
) -> DataStreamWriter:
    """Call ``write_batch`` on each micro-batch; it must commit it to all ``tables`` that lack it.

    Spark may replay the last batch after a restart. If it is already committed, it is consumed
    without being written, so that upstream stateful operators still update their state. The
    session is configured to use the RocksDB state store unless the user has set a provider.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if all(table.has_batch(batch_id) for table in tables):
            _consume_batch(batch_df)
        else:
            write_batch(batch_df, batch_id)

    _validate_checkpoint_ownership(checkpoint, tables)
    apply_defaults(stream.sparkSession, _ROCKSDB_STATE_CONF)
    return stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        process_batch
    )


def _validate_checkpoint_ownership(
    checkpoint: str, tables: Sequence[StoredTable]
) -> None:
    """Raise if a table already has batches but the checkpoint is new.

    A new query starts at batch 0 and would mistake another writer's batches for its own.
    """
    for table in tables:
        if table.has_batch(0) and not filesystem.exists(
            table.spark, f"{checkpoint}/offsets"
        ):
            raise FileExistsError(
                f"{table.path} has batches that did not come from {checkpoint}"
            )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a micro-batch so that reusing it does not repeat computation or state updates."""
    try:
        _consume_batch(rows.persist())
        yield rows
    finally:
        rows.unpersist()


def _consume_batch(rows: DataFrame) -> None:
    rows.select().write.format("noop").mode("append").save()
