"""Read records from files that are too large for a single task.

A file is read as *segments* (``file_path``, ``position``, ``body``) that may be split anywhere.
The text between a segment's first and last record boundary is parsed without a shuffle. Only the
short edge fragments outside these boundaries are shuffled, to be merged with adjacent fragments.
They are read in a separate scan, so no text is ever cached or copied.
"""

import itertools
from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count_if,
    floor,
    inline,
    lit,
    octet_length,
    posexplode_outer,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from strandline.functions.columns import bind, count_newlines, expand_struct_once
from strandline.functions.letters import cut
from strandline.functions.paths import UNSPLITTABLE_SUFFIXES
from strandline.operators.layout import fan_out
from strandline.operators.skew import with_running_total, salted_join
from strandline.reporting import log
from strandline.sources import filesystem
from strandline.sources.files import (
    MAX_CHUNKS_PER_SEGMENT,
    FileSource,
    normalize_paths,
    create_path_table,
    scan_segments,
)
from strandline.sources.records import (
    Delimiter,
    RecordFormat,
    quarantine_columns,
    explode_records,
    is_blank_record,
    with_malformed_reason,
)
from strandline.tables import MALFORMED_LINES
from strandline.workspace import run_concurrently, materialize

BLOCKS_PER_SEGMENT = 128
_PARTS_PER_SEGMENT = 3
_EOF_POSITION = 1 << 46


class LargeFiles(ABC):
    """Base class for reading a set of large files, independent of how they are stored."""

    # Positions per file section, and a strict upper bound on the number of records in a segment.
    section_span: int
    ids_per_segment: int

    @abstractmethod
    def paths(self) -> DataFrame:
        """Return the distinct ``file_path`` values."""

    @abstractmethod
    def where(self, condition: Column) -> "LargeFiles":
        """Filter the files by a condition on ``file_path``."""

    @abstractmethod
    def segments(self, separator: str) -> DataFrame:
        """Return the files' text as segments, split before a ``separator`` where possible."""

    def records(self, record_format: RecordFormat) -> DataFrame:
        """Split the files into records, like ``split_records``.

        ``record_id`` increases monotonically within a file but has large gaps. A format with file
        columns needs one extra pass to aggregate them over each file.
        """
        chunks = self._whole_records(record_format.delimiter)

        def extract_records(df: DataFrame, *passthrough_cols: str) -> DataFrame:
            records_col = record_format.records.alias("records")
            records = explode_records(
                df.select(
                    "file_path", "position", "lead", *passthrough_cols, records_col
                )
            )
            monotonic_id = col("position") * self.ids_per_segment + col("record_id")
            owned_records = records.where(col("record_id") >= col("lead")).withColumn(
                "record_id", monotonic_id
            )
            return with_malformed_reason(
                owned_records.drop("position", "lead"), record_format
            )

        if not (file_columns := record_format.file_columns):
            return extract_records(chunks)
        agg_exprs = [
            column.conclusion(F.max(column.evidence(record_format.record))).alias(name)
            for name, column in file_columns.items()
        ]
        by_file = (
            extract_records(chunks).where(col("reason").isNull()).groupBy("file_path")
        )
        file_values = materialize(by_file.agg(*agg_exprs), "file-columns")
        return extract_records(
            salted_join(chunks, file_values, ["file_path"], "left"), *file_columns
        )

    def malformed(self, record_format: RecordFormat) -> DataFrame:
        """Return the malformed records, each with its starting line number in the file.

        Lines and records are counted per chunk; only those counts are accumulated across a file.
        """
        diagnostics = materialize(self._findings(record_format), "malformed")
        chunk_key = ["file_path", "position"]
        record_key = ["file_path", "record_no"]
        counts = diagnostics.select(*chunk_key, "n_breaks", "n_records").dropna()
        for name in ("n_breaks", "n_records"):
            totals = with_running_total(
                counts, chunk_key[:1], chunk_key[1:], self._section(), col(name), "n"
            )
            counts = totals.withColumn(name, col("n") - col(name)).drop("n")
        line_no = col("n_breaks") + col("start") + 1
        numbered = (
            diagnostics.drop("n_breaks", "n_records")
            .join(counts, chunk_key)
            .withColumns(
                {"line_no": line_no, "record_no": col("n_records") + col("index")}
            )
        )
        # A record that spans several chunks ends where its last continuation ends.
        continuations = numbered.where((col("index") < 0) & (col("n_lines") > 1))
        end_lines = continuations.groupBy(*record_key).agg(
            F.max(line_no + col("n_lines")).alias("end")
        )
        malformed = numbered.where("is_malformed").join(end_lines, record_key, "left")
        n_lines = coalesce(col("end") - line_no, "n_lines")
        return MALFORMED_LINES.project(malformed.withColumn("n_lines", n_lines))

    def _findings(self, record_format: RecordFormat) -> DataFrame:
        """Return the malformed records, plus each chunk's first record with that chunk's counts.

        ``index`` and ``start`` are record and line offsets within the chunk, excluding any overlap
        with the previous chunk.
        """
        lead = col("lead")
        chunk_info = struct(
            (count_newlines(col("body")) - lead).alias("n_breaks"),
            record_format.records.alias("lines"),
            record_format.delimiter.start_lines(col("body")).alias("start"),
        )
        chunks = self._whole_records(record_format.delimiter)
        records = (
            chunks.select("file_path", "position", lead, expand_struct_once(chunk_info))
            .withColumn("n_records", array_size("lines") - lead)
            .select(
                "*",
                posexplode_outer(arrays_zip("lines", "start")).alias("at", "record"),
            )
            .withColumn("lines", coalesce("record.lines", array(lit(""))))
        )
        is_first = zeroifnull("at") == 0
        is_malformed = (
            col("reason").isNotNull() & ~is_blank_record() & (col("at") >= lead)
        )
        first_or_malformed = with_malformed_reason(records, record_format).where(
            is_first | is_malformed
        )
        return first_or_malformed.select(
            "file_path",
            "position",
            *(
                when(is_first, col(name)).alias(name)
                for name in ("n_breaks", "n_records")
            ),
            (col("at") - lead).alias("index"),
            (col("record.start") - lead).alias("start"),
            is_malformed.alias("is_malformed"),
            *quarantine_columns(record_format),
        )

    def _section(self) -> Column:
        return floor(col("position") / (_PARTS_PER_SEGMENT * self.section_span))

    def _whole_records(self, delimiter: Delimiter) -> DataFrame:
        """Return text chunks that start and end at a record boundary or a file boundary.

        When ``lead`` is 1, the first line overlaps the end of the previous chunk, and the first
        record belongs to that chunk.
        """
        segments = self.segments(delimiter.text)
        parts = segments.select("file_path", inline(_split_segment(delimiter)))
        is_complete = col("opens") & col("closes")
        # Merge edge fragments within each file section first. At most two per section remain
        # incomplete, and only those are merged per file, so this scales to any file size.
        merged_by_section = _merge_edge_fragments(
            parts.where(~is_complete), self._section()
        )
        merged_edges = _merge_edge_fragments(
            merged_by_section, when(is_complete, col("position"))
        )
        return (
            parts.where(is_complete).unionByName(merged_edges).drop("opens", "closes")
        )


class FileList(LargeFiles):
    """Large files given as explicit file system paths. Rejects missing paths and directories."""

    section_span = 1 << 32
    ids_per_segment = 2 * MAX_CHUNKS_PER_SEGMENT

    def __init__(self, spark: SparkSession, paths: str | Sequence[str]):
        self._spark = spark
        self._paths = sorted(
            {filesystem.qualify_path(spark, path) for path in normalize_paths(paths)}
        )
        run_concurrently(
            spark,
            [partial(filesystem.require_file, spark, path) for path in self._paths],
        )

    def paths(self) -> DataFrame:
        return create_path_table(self._spark, self._paths)

    def where(self, condition: Column) -> "FileList":
        return FileList(
            self._spark, self.paths().where(condition).toArrow()[0].to_pylist()
        )

    def segments(self, separator: str) -> DataFrame:
        spark, paths = self._spark, self._paths
        # The scan drops a separator at the very end of a file. It is a truncated record, so restore it.
        suffix_checks = [
            partial(filesystem.ends_with, spark, path, separator) for path in paths
        ]
        truncated_files = create_path_table(
            spark,
            list(itertools.compress(paths, run_concurrently(spark, suffix_checks))),
        )
        eof_segments = truncated_files.withColumns(
            {"position": lit(_EOF_POSITION), "body": lit(separator)}
        )
        if not paths:
            return eof_segments
        segments = scan_segments(
            spark, [*map(filesystem.literal_pattern, paths)], separator
        )
        unsplittable = [path for path in paths if path.endswith(UNSPLITTABLE_SUFFIXES)]
        for path in unsplittable:
            log.warning(
                "%s cannot be read in splits; one task has to decompress it", path
            )
        if unsplittable:
            segments = fan_out(segments, "file_path", "position")
        return segments.unionByName(eof_segments)


class BlockTable(LargeFiles):
    """Large files stored as rows of ``file_path``, ``block_no`` and ``body``, in any order.

    Blocks are deduplicated on read.
    """

    section_span = 4096
    ids_per_segment = 1 << 31

    def __init__(self, blocks: DataFrame, blocks_per_segment: int = BLOCKS_PER_SEGMENT):
        self._blocks = blocks
        self._blocks_per_segment = blocks_per_segment

    def paths(self) -> DataFrame:
        return self._blocks.select("file_path").distinct()

    def where(self, condition: Column) -> "BlockTable":
        return BlockTable(self._blocks.where(condition), self._blocks_per_segment)

    def segments(self, separator: str) -> DataFrame:
        position = floor(col("block_no") / self._blocks_per_segment)
        blocks = fan_out(
            self._blocks.withColumn("position", position), "file_path", "position"
        )
        return blocks.groupBy("file_path", "position").agg(_concat_in_order("block_no"))


def create_large_file_reader(spark: SparkSession, source: FileSource) -> LargeFiles:
    """Create a reader for a list of paths or a DataFrame of blocks."""
    return (
        BlockTable(source) if isinstance(source, DataFrame) else FileList(spark, source)
    )


def _split_segment(delimiter: Delimiter) -> Column:
    """Split a segment into head, middle and tail, or one edge fragment if it has no boundary."""
    body = col("body")

    def make_part(
        part_index: int, start_split: Column | None, end_split: Column | None
    ) -> Column:
        start = lit(0) if start_split is None else start_split.resume
        end = octet_length(body) if end_split is None else end_split.end
        fields = {
            "position": col("position") * _PARTS_PER_SEGMENT + part_index,
            "body": cut(body.cast("binary"), start, end - start),
            "lead": (
                lit(0)
                if start_split is None
                else (start_split.resume < start_split.end).cast("int")
            ),
            "opens": lit(start_split is not None),
            "closes": lit(end_split is not None),
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    def split_at(first: Column, last: Column) -> Column:
        return array(
            make_part(0, None, first),
            make_part(1, first, last),
            make_part(2, last, None),
        )

    def build_parts(first: Column) -> Column:
        parts = bind(delimiter.last_cut(body), lambda last: split_at(first, last))
        return when(first.isNotNull(), parts).otherwise(array(make_part(0, None, None)))

    return bind(delimiter.first_cut(body), build_parts)


def _merge_edge_fragments(fragments: DataFrame, scope: Column) -> DataFrame:
    """Within each scope, concatenate each fragment starting at a boundary with its continuations."""
    running_window = Window.partitionBy("file_path", "scope").orderBy("position")
    return (
        fragments.withColumn("scope", scope)
        .withColumn("seam", count_if("opens").over(running_window))
        .groupBy("file_path", "scope", "seam")
        .agg(
            _concat_in_order("position"),
            F.min("position").alias("position"),
            *(F.max(flag).alias(flag) for flag in ("lead", "opens", "closes")),
        )
        .drop("scope", "seam")
    )


def _concat_in_order(order_col: str) -> Column:
    parts = sort_array(collect_set(struct(order_col, "body")))
    return array_join(parts.body, "").alias("body")
