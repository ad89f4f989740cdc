"""Read text files into DataFrames.

A *file table* has one row per file, with ``file_path`` and ``body`` columns. Jobs accept either
glob patterns or a file table, so files already stored in Parquet do not need to be extracted.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, convert_timezone, lit, zeroifnull

from strandline.functions.buffers import groupby_batches
from strandline.functions.columns import remove_prefix
from strandline.functions.paths import uri_to_path
from strandline.operators.copies import deduplicate_by_key
from strandline.sources.filesystem import (
    list_indexed_files,
    literal_pattern,
    qualify_path,
)

Patterns = str | Sequence[str]
FileSource = Patterns | DataFrame

MAX_CHUNKS_PER_SEGMENT = 1 << 14


def normalize_paths(patterns: Patterns) -> list[str]:
    """Return one or more paths as a deduplicated list."""
    return [patterns] if isinstance(patterns, str) else list(dict.fromkeys(patterns))


def create_path_table(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Create a DataFrame with a single ``file_path`` column from a list of paths."""
    return spark.createDataFrame(pa.table({"file_path": pa.array(paths, pa.string())}))


def to_file_table(wholetext_df: DataFrame) -> DataFrame:
    """Convert a batch or streaming ``wholetext`` scan to a file table."""
    path = uri_to_path(col("_metadata.file_path"))
    return wholetext_df.select(path.alias("file_path"), col("value").alias("body"))


def list_files(spark: SparkSession, patterns: Patterns) -> DataFrame:
    """List ``file_path``, ``size_bytes`` and ``modified_at`` of matching files without opening them.

    Spark scans skip empty files, so these are added from the file index with a null timestamp.
    """
    scan = spark.read.format("binaryFile").load(normalize_paths(patterns))
    mtime = convert_timezone(None, lit("UTC"), col("modificationTime"))
    non_empty = scan.select(
        col("path").alias("file_path"), "length", mtime.alias("modified_at")
    )
    return (
        list_indexed_files(scan)
        .select(uri_to_path(col("uri")).alias("file_path"))
        .join(non_empty.distinct(), "file_path", "left")
        .select("file_path", zeroifnull("length").alias("size_bytes"), "modified_at")
    )


def read_whole_files(
    spark: SparkSession, source: FileSource, *, with_empty: bool = False
) -> DataFrame:
    """Read ``source`` as a file table, deduplicated by path.

    Only files with duplicate paths are shuffled; a single pattern without braces has no duplicates.
    ``with_empty`` includes empty files on disk, at the cost of a second file listing.
    """
    if isinstance(source, DataFrame):
        return deduplicate_by_key(source.select("file_path", "body"), ["file_path"])
    patterns = normalize_paths(source)
    files = to_file_table(spark.read.text(patterns, wholetext=True))
    if len(patterns) > 1 or "{" in patterns[0]:
        listing = (
            spark.read.format("binaryFile").load(patterns).withColumn("value", lit(""))
        )
        files = deduplicate_by_key(files, ["file_path"], to_file_table(listing))
    if with_empty:
        empty_files = list_files(spark, patterns).where(col("size_bytes") == 0)
        files = files.unionByName(
            empty_files.select("file_path", lit("").alias("body"))
        )
    return files


def files_at(
    spark: SparkSession, paths: Sequence[str], folder: str | None = None
) -> DataFrame:
    """Read literal (non-glob) paths as a file table. Paths are relative to ``folder`` if given."""
    root = f"{qualify_path(spark, folder)}/" if folder else ""
    patterns = [literal_pattern(root + path) for path in normalize_paths(paths)]
    files = to_file_table(spark.read.text(patterns, wholetext=True))
    return files.withColumn("file_path", remove_prefix(col("file_path"), root))


def scan_segments(spark: SparkSession, patterns: Patterns, separator: str) -> DataFrame:
    """Read files of any size in splits, as segments with boundaries just before a ``separator``.

    Returns ``file_path``, ``position`` and ``body``. Concatenating a file's segments in
    ``position`` order reproduces its text, except for a trailing separator. Requires no shuffle.
    """

    def to_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splits = groupby_batches(batches, "file_path", "file_block_start")
        for (uri, split_start), group in splits:
            step = MAX_CHUNKS_PER_SEGMENT
            slices = (
                b["value"][i : i + step] for b in group for i in range(0, len(b), step)
            )
            for position, chunks in enumerate(slices, split_start):
                if position > 0:
                    chunks = pa.concat_arrays([pa.array([""], chunks.type), chunks])
                chunk_list = pa.ListArray.from_arrays([0, len(chunks)], chunks)
                body = pc.binary_join(chunk_list, pa.scalar(separator, chunks.type))
                yield pa.record_batch(
                    {"uri": [uri], "position": [position], "body": body}
                )

    chunks_df = spark.read.text(normalize_paths(patterns), lineSep=separator).select(
        "_metadata.file_path", "_metadata.file_block_start", "value"
    )
    segments = chunks_df.mapInArrow(
        to_segments, "uri string, position bigint, body string"
    )
    return segments.select(
        uri_to_path(col("uri")).alias("file_path"), "position", "body"
    )
