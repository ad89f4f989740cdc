"""Splittable text archives that pack many small files into a few large ones.

Each member consists of a marker, the file path, a separator, the unmodified file contents, and LF.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_distinct,
    explode,
    instr,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    row_number,
    sha2,
    struct,
)

from strandline.functions.columns import (
    substring_after,
    substring_before,
    split_literal,
    drop_first,
)
from strandline.functions.paths import file_name, uri_to_path
from strandline.reporting import DropReport, first_matching_reason
from strandline.sources import filesystem
from strandline.sources.files import FileSource, Patterns, normalize_paths
from strandline.workspace import materialize_with_count, release

# Member start markers for the two archive types, and the separator that follows a member's path.
SEQUENCE_MARKER = "\n>>>>>file_path:"
REGION_MARKER = ">>>split_gbk_file:#"
PATH_SEPARATOR = "\n"

PART_PREFIX = "part-"


def part_file_glob(folder: str) -> str:
    """Return the glob pattern for the part files in an archive directory."""
    return f"{filesystem.literal_pattern(folder)}/{PART_PREFIX}*"


def format_member(marker: str, separator: str = PATH_SEPARATOR) -> Column:
    """Format a file table row as an archive member, without the trailing LF."""
    return concat(lit(marker), "file_path", lit(separator), "body")


def packing_reject_conditions(
    marker: str, separator: str = PATH_SEPARATOR
) -> dict[str, Column]:
    """Return the conditions, keyed by reason, under which a packed file could not be read back."""
    marker_text = marker.lstrip("\n")
    path = col("file_path")
    if not (marker_text and separator):
        raise ValueError(
            "an archive needs a marker with more than line ends, and a separator"
        )
    parsed_path = substring_before(concat(path, lit(separator)), separator)
    return {
        "no_body": col("body").isNull(),
        "bad_path": (path == "") | (parsed_path != path),
        "holds_marker": concat(format_member("", separator), lit("\n")).contains(
            marker_text
        ),
    }


def write_archive(
    files: DataFrame,
    output: str,
    marker: str,
    n_parts: int | None = None,
    separator: str = PATH_SEPARATOR,
) -> DataFrame:
    """Pack a file table into at most ``n_parts`` files in a new directory, and read it back.

    Files that match a reject condition are skipped, and their counts are logged.
    """
    spark = files.sparkSession
    filesystem.require_paths_absent(spark, output)
    conditions = packing_reject_conditions(marker, separator)
    report = DropReport("refused files", conditions)
    if n_parts:
        files = files.repartition(n_parts, "file_path")
    accepted = report.keep_rest(
        files.withColumn("reason", first_matching_reason(conditions))
    )
    accepted.select(format_member(marker, separator)).write.text(output)
    report.log()
    return _parse_members(
        _scan_chunks(spark, part_file_glob(output), marker), separator
    )


def read_members(
    spark: SparkSession,
    source: FileSource,
    marker: str,
    separator: str = PATH_SEPARATOR,
    *,
    keep_closing_newline: bool = False,
) -> DataFrame:
    """Read all members, including duplicates, as ``archive_path``, ``file_path`` and ``body``.

    Archives on disk are read in splits. For a file table, only the ``part-*`` files are read, since
    success markers and leftover files share their directory. Text before an archive's first marker
    and chunks without a path are skipped.
    """
    if isinstance(source, DataFrame):
        chunks = source.where(
            file_name(col("file_path")).startswith(PART_PREFIX)
        ).select(
            col("file_path").alias("archive_path"),
            explode(drop_first(split_literal(col("body"), marker))).alias("piece"),
        )
    else:
        chunks = _drop_preambles(_scan_chunks(spark, source, marker))
    return _parse_members(chunks, separator, keep_closing_newline)


def _scan_chunks(spark: SparkSession, patterns: Patterns, marker: str) -> DataFrame:
    return spark.read.text(normalize_paths(patterns), lineSep=marker).select(
        uri_to_path(col("_metadata.file_path")).alias("archive_path"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("piece"),
    )


def _drop_preambles(chunks: DataFrame) -> DataFrame:
    """Drop the text before each archive's first marker.

    Only the rare archives with a non-empty preamble are shuffled.
    """
    indexed = chunks.withColumn("place", monotonically_increasing_id())
    is_first_split = col("split_start") == 0
    flag = min_by(col("piece") != "", "place").alias("has_preamble")
    flagged = (
        indexed.where(is_first_split)
        .groupBy("archive_path")
        .agg(flag)
        .where("has_preamble")
    )
    flagged, n_flagged = materialize_with_count(flagged, "archives-with-preambles")
    if not n_flagged:
        release(flagged)
        return chunks
    rank = row_number().over(
        Window.partitionBy("archive_path", "split_start").orderBy("place")
    )
    ranked = indexed.join(flagged, "archive_path", "left_semi").withColumn(
        "place", rank
    )
    without_preambles = ranked.where(~is_first_split | (col("place") > 1)).drop("place")
    return chunks.join(flagged, "archive_path", "left_anti").unionByName(
        without_preambles
    )


def _parse_members(
    chunks: DataFrame, separator: str, keep_closing_newline: bool = False
) -> DataFrame:
    chunk = col("piece")
    if not keep_closing_newline:
        trimmed = left(chunk, length(chunk) - chunk.endswith("\n").cast("int"))
        chunks = chunks.withColumn("piece", explode(array(trimmed)))
    return chunks.where(instr(chunk, separator) > 1).select(
        "archive_path",
        substring_before(chunk, separator).alias("file_path"),
        substring_after(chunk, separator).alias("body"),
    )


def deduplicate_members(members: DataFrame) -> DataFrame:
    """Return a file table with the longest body for each path, breaking ties by byte order.

    This ensures that a copy truncated during packing never replaces a complete one.
    """
    longest = F.min(struct(-length("body"), "body"))
    return members.groupBy("file_path").agg(longest.body.alias("body"))


def build_member_index(members: DataFrame) -> DataFrame:
    """Summarize the copies, distinct versions and source archives of each member path."""
    digests = members.select(
        "file_path",
        "archive_path",
        sha2("body", 256).alias("digest"),
        length("body").cast("bigint").alias("n_chars"),
    )
    return digests.groupBy("file_path").agg(
        count("*").alias("n_copies"),
        count_distinct("digest").alias("n_versions"),
        count_distinct("archive_path").alias("n_archives"),
        F.max("n_chars").alias("kept_chars"),
        F.min("archive_path").alias("first_archive"),
    )
