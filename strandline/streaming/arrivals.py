"""Streaming file sources, and a helper to replay a stored table as a file stream."""

import itertools
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, rand
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from strandline.functions.columns import remove_prefix
from strandline.operators.layout import get_parallelism
from strandline.session import temporary_defaults
from strandline.sources import filesystem
from strandline.sources.files import to_file_table
from strandline.workspace import new_scratch_path

StreamJob = Callable[[DataFrame, str], DataStreamWriter]

# By default Spark ignores a file that is a week older than the newest one it has seen.
_MAX_FILE_AGE = "36500d"

# On a mounted file system a plain rename is atomic and Hadoop keeps its own checksums. Spark's
# defaults would spawn several subprocesses for every checkpoint file there.
_MOUNTED_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def watch_files(
    spark: SparkSession, pattern: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the ``file_path`` and ``body`` of each text file that is moved into place."""
    return to_file_table(
        _create_stream_reader(spark, files_per_batch).text(pattern, wholetext=True)
    )


def watch_folder(
    spark: SparkSession, folder: str, pattern: str, files_per_batch: int | None = None
) -> DataFrame:
    """Like ``watch_files``, but ``pattern`` and the returned paths are relative to ``folder``."""
    root = filesystem.qualify_path(spark, folder)
    files = watch_files(
        spark, f"{filesystem.literal_pattern(root)}/{pattern}", files_per_batch
    )
    return files.withColumn("file_path", remove_prefix(col("file_path"), f"{root}/"))


def watch_table(
    spark: SparkSession,
    pattern: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the rows of each Parquet file that is moved into place."""
    return _create_stream_reader(spark, files_per_batch).schema(schema).parquet(pattern)


def replay_table(
    df: DataFrame, job: StreamJob, batches_per_run: Sequence[int] = (2, 1)
) -> None:
    """Replay all rows of a table through a streaming job, to backfill or to test recovery.

    Rows are randomly assigned to batches. The job is stopped after each run and restarted from
    its checkpoint for the next.
    """
    spark = df.sparkSession
    folder = new_scratch_path(spark, "replay")
    random_batch_id = floor(rand(seed=0) * sum(batches_per_run))
    df.withColumn("delivery", random_batch_id).write.partitionBy("delivery").parquet(
        f"{folder}/held"
    )
    filesystem.make_directory(spark, f"{folder}/inbox")
    # Streaming shuffle partitions are never coalesced, and each checkpoints its state in every batch.
    conf = {"spark.sql.shuffle.partitions": str(get_parallelism(spark))}
    if filesystem.qualify_path(spark, folder).startswith("file:"):
        conf |= _MOUNTED_CHECKPOINT_CONF
    batch_ids = iter(range(sum(batches_per_run)))
    for n_batches in batches_per_run:
        stream_df = watch_table(spark, f"{folder}/inbox/*", df.schema)
        with temporary_defaults(spark, conf):
            query = job(stream_df, f"{folder}/checkpoint").start()
        try:
            for batch_id in itertools.islice(batch_ids, n_batches):
                staged_path = f"{folder}/held/delivery={batch_id}"
                if filesystem.exists(spark, staged_path):
                    filesystem.publish(spark, staged_path, f"{folder}/inbox/{batch_id}")
                    _await_new_batch(query)
        finally:
            query.stop()


def _await_new_batch(query: StreamingQuery) -> None:
    # The first call may return on a listing that began before the files arrived; the second cannot.
    query.processAllAvailable()
    query.processAllAvailable()
