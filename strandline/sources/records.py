"""Record formats, which define how to split a file into records and parse them into typed rows.

A format consists of column expressions. Built-in and user-defined formats run through the same
loaders.
"""

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_prepend,
    array_repeat,
    array_size,
    coalesce,
    col,
    concat,
    element_at,
    flatten,
    get,
    left,
    length,
    lit,
    octet_length,
    posexplode_outer,
    regexp_extract,
    struct,
    substring,
    transform,
    try_element_at,
    when,
)

from strandline.functions.columns import (
    substring_after,
    substring_before,
    bind,
    count_newlines,
    lines_of,
    indices_where,
    split_literal,
    normalize_newlines,
    drop_first,
    remove_prefix,
)
from strandline.functions.letters import cut
from strandline.reporting import first_matching_reason
from strandline.tables import MALFORMED_RECORDS, RECORD_KEY, TableType

EXCERPT_LENGTH = 50
_USUAL_EDGE_BYTES = 4096

Expression = Callable[[Column], Column]


@dataclass(frozen=True)
class Delimiter:
    """Defines the record boundaries of a text format.

    ``text`` is the separator between two records. ``split`` splits a text into an array of records,
    each an array of lines (see ``lines_of``). ``start_lines`` returns the zero-based line number at
    which each record starts.

    ``cuts`` is used for large files. Given any slice of a file, it returns the first and last safe
    split point, if any: a point where splitting the two sides into records separately gives the
    same result as splitting them together. Each is a struct of two byte offsets: the ``end`` of
    the left side, and where to ``resume`` the right side. ``resume`` may be one line earlier, in
    which case the right side's first record is only a continuation of one from the left side.
    """

    text: str
    split: Expression
    start_lines: Expression
    cuts: Expression

    def first_cut(self, body: Column) -> Column:
        """Return the first split point, or null. Scans the full text only if its head has none."""
        head = cut(body.cast("binary"), lit(0), _USUAL_EDGE_BYTES)
        return coalesce(*(get(self.cuts(text), 0) for text in (head, body)))

    def last_cut(self, body: Column) -> Column:
        """Return the last split point, or null. Scans the full text only if its tail has none."""

        def find_last_split(suffix: Column) -> Column:
            relative_points = self.cuts(suffix)
            offset = octet_length(body) - octet_length(suffix)
            split_points = transform(
                relative_points,
                lambda point: make_split_point(
                    point.end + offset, point.resume + offset
                ),
            )
            return try_element_at(split_points, lit(-1))

        last_bytes = substring(
            body.cast("binary"), -_USUAL_EDGE_BYTES, _USUAL_EDGE_BYTES
        )
        last_lines = regexp_extract(last_bytes.cast("string"), r"(?s)\n.*", 0)
        return coalesce(bind(last_lines, find_last_split), find_last_split(body))


def make_split_point(end: Column, resume: Column) -> Column:
    """Build a split point struct for ``Delimiter.cuts``."""
    return struct(end.alias("end"), resume.alias("resume"))


def _split_points_after(boundary: str) -> Expression:
    def find_split_points(body: Column) -> Column:
        prefixes = (
            regexp_extract(body, rf"(?s)\A{skip}{boundary}", 0)
            for skip in (".*?", ".*")
        )
        offsets = when(body.rlike(boundary), array(*map(octet_length, prefixes)))
        return transform(offsets, lambda offset: make_split_point(offset, offset))

    return find_split_points


def line_prefix_delimiter(marker: str) -> Delimiter:
    """Create a delimiter that starts a record at each line beginning with ``marker``.

    Text before the first such line is ignored. Lines may end in LF or CRLF.
    """
    boundary = rf"\n(?={re.escape(marker)})"

    def split(body: Column) -> Column:
        record_texts = drop_first(
            F.split(concat(lit("\n"), normalize_newlines(body)), boundary)
        )
        return transform(record_texts, lines_of)

    def find_start_lines(lines: Column) -> Column:
        return indices_where(lines, lambda i: lines[i].startswith(marker))

    return Delimiter(
        "\n" + marker,
        split,
        lambda body: bind(F.split(body, "\n"), find_start_lines),
        _split_points_after(boundary),
    )


def literal_delimiter(separator: str) -> Delimiter:
    """Create a delimiter that splits on a literal ``separator``. CR is an ordinary character."""

    def split(body: Column) -> Column:
        return transform(split_literal(body, separator), lines_of)

    def find_start_lines(body: Column) -> Column:
        def build_start_flags(record_text: Column) -> Column:
            newline_flags = array_repeat(
                lit(False), count_newlines(record_text) + separator.count("\n")
            )
            return array_prepend(newline_flags, True)

        def count_preceding_newlines(is_start: Column) -> Column:
            start_indices = indices_where(is_start, lambda i: is_start[i])
            return transform(
                start_indices,
                lambda flag_index, record_index: flag_index - record_index,
            )

        return bind(
            flatten(transform(split_literal(body, separator), build_start_flags)),
            count_preceding_newlines,
        )

    return Delimiter(
        separator,
        split,
        find_start_lines,
        _split_points_after(f"(?={re.escape(separator)})"),
    )


class FileColumn(NamedTuple):
    """A file-level column, aggregated from the file's records.

    ``evidence`` is evaluated on each valid record, and ``conclusion`` is applied to the maximum.
    """

    evidence: Expression
    conclusion: Expression


@dataclass(frozen=True)
class RecordFormat:
    """A text format. Its callables receive a record as an array of lines, minus trailing empty ones.

    ``parse`` returns the columns of ``table_type`` other than ``record_id`` and ``file_path``.
    ``defects`` holds the named conditions that mark a record as malformed and exclude it from
    parsing. ``file_columns`` are aggregated over all valid records of each file, and ``parse`` may
    refer to them by name. If ``decode`` is set, it is applied to the lines once, and ``parse``
    and ``defects`` receive its result instead.
    """

    table_type: TableType
    delimiter: Delimiter
    parse: Callable[[Column], Mapping[str, Column]]
    defects: Mapping[str, Expression] = field(default_factory=dict)
    file_columns: Mapping[str, FileColumn] = field(default_factory=dict)
    decode: Expression | None = None

    @property
    def record(self) -> Column:
        """The ``split_records`` output column that is passed to ``parse`` and ``defects``."""
        return col("decoded" if self.decode else "lines")

    # Cached because large expressions are slow to build and a stream needs them in every batch.
    @cached_property
    def records(self) -> Column:
        """A file's ``body`` split into an array of records, each an array of lines."""
        return self.delimiter.split(col("body"))

    @cached_property
    def reason(self) -> Column:
        """The name of the first defect of ``record``, or null if it is valid."""
        return self.first_defect(self.record)

    @cached_property
    def columns(self) -> dict[str, Column]:
        """The column expressions that ``parse`` returns for a valid ``record``."""
        return dict(self.parse(self.record))

    def first_defect(self, lines: Column) -> Column:
        """Return the name of a record's first defect, or null if it is valid."""
        return first_matching_reason(
            {name: predicate(lines) for name, predicate in self.defects.items()}
        )


def parse_header(line: Column, marker: str) -> dict[str, Column]:
    """Split a header line at its first space into ``seq_id`` and ``description``."""
    header = remove_prefix(line, marker)
    return {
        "seq_id": substring_before(header, " "),
        "description": substring_after(header, " "),
    }


def split_records(files: DataFrame, record_format: RecordFormat) -> DataFrame:
    """Return one row per non-blank record with its key, ``lines`` and a ``reason`` if malformed.

    ``record_id`` is the zero-based index within the file, counting malformed and blank records.
    """
    by_file = files.select("file_path", record_format.records.alias("records"))
    for name, column in record_format.file_columns.items():
        valid_records = F.filter(
            "records", lambda lines: record_format.first_defect(lines).isNull()
        )
        max_value = array_max(transform(valid_records, column.evidence))
        by_file = by_file.withColumn(name, column.conclusion(max_value))
    return with_malformed_reason(explode_records(by_file), record_format)


def explode_records(df: DataFrame) -> DataFrame:
    """Explode the ``records`` array into ``record_id`` and ``lines``, dropping blank records."""
    # The outer variant keeps the optimizer from splitting every file twice to test for emptiness.
    exploded = posexplode_outer("records").alias("record_id", "lines")
    records = df.select(*df.drop("records").columns, exploded).where(~is_blank_record())
    return records.withColumn("record_id", col("record_id").cast("bigint"))


def is_blank_record() -> Column:
    """Return whether a record's ``lines`` are all empty."""
    return element_at("lines", -1) == ""


def with_malformed_reason(records: DataFrame, record_format: RecordFormat) -> DataFrame:
    """Validate each record's ``lines`` and add ``reason``: its first defect, or null if valid."""
    if record_format.decode:
        records = records.withColumn("decoded", record_format.decode(col("lines")))
    return records.withColumn("reason", record_format.reason)


def parse_records(records: DataFrame, record_format: RecordFormat) -> DataFrame:
    """Parse the valid records into rows of the format's table type."""
    parsed = records.where(col("reason").isNull()).withColumns(record_format.columns)
    return record_format.table_type.project(parsed)


def parse_files(files: DataFrame, record_format: RecordFormat) -> DataFrame:
    """Parse the valid records of a file table into typed rows, without a shuffle."""
    return parse_records(split_records(files, record_format), record_format)


def quarantine_columns(record_format: RecordFormat) -> list[Column]:
    """Return the quarantine table columns ``reason``, ``n_lines`` and ``excerpt``."""
    text = remove_prefix(
        array_join("lines", "\n"), record_format.delimiter.text.lstrip("\n")
    )
    truncated = concat(left(text, lit(EXCERPT_LENGTH)), lit("..."))
    return [
        col("reason"),
        array_size("lines").cast("bigint").alias("n_lines"),
        when(length(text) < EXCERPT_LENGTH, text).otherwise(truncated).alias("excerpt"),
    ]


def malformed_records(records: DataFrame, record_format: RecordFormat) -> DataFrame:
    """Return the malformed records as rows of a quarantine table."""
    malformed = records.where(col("reason").isNotNull())
    return MALFORMED_RECORDS.check(
        malformed.select(*RECORD_KEY, *quarantine_columns(record_format))
    )
