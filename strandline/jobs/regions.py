"""Load an annotation program's region files into a stored feature table.

A ``source`` is either the result folder, laid out as ``dataset/genome/name.regionNNN.gbk``, or a
file table whose paths are relative to such a folder.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from strandline.operators.layout import get_parallelism, fan_out
from strandline.reporting import DropReport
from strandline.sources import archives, filesystem
from strandline.sources.archives import REGION_MARKER
from strandline.sources.files import read_whole_files
from strandline.sources.genbank import (
    LOCATION_WITHOUT_NUMBER,
    REGION_PATTERN,
    is_region_file,
    parse_features,
    split_features,
)
from strandline.sources.stored import (
    METADATA_FILE,
    StoredTable,
    store_table,
    resolve_stored_type,
)
from strandline.tables import FEATURE_TYPES, FEATURES, INDEXED_FEATURES

FEATURE_FOLDER = "temp/parsed_rows"


def region_files(
    spark: SparkSession,
    source: str | DataFrame,
    packed: bool = False,
    marker: str = REGION_MARKER,
) -> DataFrame:
    """Return the file table for a result folder or, if ``packed``, a ``pack_regions`` archive."""
    is_dataframe = isinstance(source, DataFrame)
    if packed:
        part_files = source if is_dataframe else archives.part_file_glob(source)
        return archives.read_members(
            spark, part_files, marker, keep_closing_newline=True
        )
    if is_dataframe:
        return source.where(is_region_file(col("file_path"))).select(
            "file_path", "body"
        )
    return read_whole_files(spark, _region_pattern(source))


def _region_pattern(folder: str) -> str:
    return f"{filesystem.literal_pattern(folder)}/{REGION_PATTERN}"


def _parse_features_with_report(files: DataFrame) -> tuple[DataFrame, DropReport]:
    report = DropReport("dropped features", [LOCATION_WITHOUT_NUMBER])
    return parse_features(report.keep_rest(split_features(files))), report


def extract_features(
    spark: SparkSession,
    source: str | DataFrame,
    output: str,
    partitions: int | None = None,
    packed: bool = False,
    marker: str = REGION_MARKER,
) -> DataFrame:
    """Parse all region files into the new table ``output/temp/parsed_rows`` and return it.

    Parsing a file costs far more than moving it, so files are dealt out to ``partitions`` tasks
    first, by default to all.
    """
    filesystem.require_paths_absent(spark, output)
    files = region_files(spark, source, packed, marker)
    features, report = _parse_features_with_report(
        files.repartition(partitions or get_parallelism(spark))
    )
    stored = store_table(features, INDEXED_FEATURES, f"{output}/{FEATURE_FOLDER}")
    report.log()
    return stored


def pack_regions(
    spark: SparkSession,
    source: str | DataFrame,
    output: str,
    n_parts: int | None = None,
    marker: str = REGION_MARKER,
) -> DataFrame:
    """Pack the region files into a new folder of part files, and return them as read back."""
    if isinstance(source, DataFrame):
        files = region_files(spark, source)
    else:
        files = read_whole_files(spark, _region_pattern(source), with_empty=True)
    return archives.write_archive(files, output, marker, n_parts)


def upsert_features(
    spark: SparkSession, source: str | DataFrame, target: str
) -> DataFrame:
    """Upsert region files into a stored feature table, and return the table.

    A file's features atomically replace all its existing rows; a file without features is a
    no-op. Only the new rows are written, regardless of table size. The target may be a table
    created by ``extract_features``.
    """
    is_new_table = not filesystem.exists(spark, f"{target}/{METADATA_FILE}")
    table_type = (
        FEATURES if is_new_table else resolve_stored_type(spark, target, FEATURE_TYPES)
    )
    table = StoredTable.open(spark, table_type, target)
    features, report = _parse_features_with_report(fan_out(region_files(spark, source)))
    table.upsert(table_type.project(features))
    report.log()
    return table.load()
