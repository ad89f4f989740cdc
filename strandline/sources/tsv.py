"""Read and write chunked TSV files with one line per row, in PostgreSQL's COPY text format.

Tabs, line breaks and backslashes in values are written as backslash escapes, null as ``\\N``, and
nothing is quoted. Line-oriented tools can process the files, and Spark can read them in splits.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, coalesce, lit, transform, when
from pyspark.sql.types import StringType, StructField, StructType

from strandline.functions.columns import replace_all, split_literal
from strandline.sources import filesystem

ROWS_PER_FILE = 1_000_000

_NULL_MARKER = r"\N"
_BACKSLASH = "\\"
_ESCAPES = {"\t": r"\t", "\n": r"\n", "\r": r"\r", "\0": r"\000"}
_CSV_OPTIONS = {
    "sep": "\t",
    "header": True,
    "quote": "",
    "comment": "\0",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _escape(value: Column) -> Column:
    text = replace_all(value.cast("string"), {_BACKSLASH: _BACKSLASH * 2, **_ESCAPES})
    return coalesce(text, lit(_NULL_MARKER))


def _unescape(text: Column) -> Column:
    unescape_map = {escape: character for character, escape in _ESCAPES.items()}
    parts = transform(
        split_literal(text, _BACKSLASH * 2),
        lambda part: replace_all(part, unescape_map),
    )
    return (
        when(text.isNull(), "")
        .when(~text.contains(_BACKSLASH), text)
        .when(text != _NULL_MARKER, array_join(parts, _BACKSLASH))
    )


def write_tsv(
    df: DataFrame, output: str, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Write a new directory of TSV files, each with a header, and return the rows read back."""
    filesystem.require_paths_absent(df.sparkSession, output)
    escaped_df = df.select(*(_escape(df[name]).alias(name) for name in df.columns))
    writer = escaped_df.write.options(
        **_CSV_OPTIONS, maxRecordsPerFile=rows_per_file, extension="tsv"
    )
    writer.csv(output, emptyValue="")
    return read_tsv(df.sparkSession, output, df.schema)


def read_tsv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read files written by ``write_tsv`` and cast their columns to ``schema``."""
    string_schema = StructType(
        [StructField(name, StringType()) for name in schema.names]
    )
    raw_df = (
        spark.read.schema(string_schema)
        .options(**_CSV_OPTIONS)
        .csv(filesystem.literal_pattern(folder))
    )
    return raw_df.select(
        *(
            _unescape(raw_df[field.name]).cast(field.dataType).alias(field.name)
            for field in schema
        )
    )
