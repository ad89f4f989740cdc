"""FASTQ format: a header line, the bases, a '+' line and one quality character per base."""

from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    get,
    length,
    lit,
    nullif,
    octet_length,
    size,
    split,
    transform,
    when,
)

from strandline.functions.columns import (
    bind,
    lines_of,
    indices_where,
    normalize_newlines,
)
from strandline.functions.quality import (
    LEGACY_OFFSET,
    STANDARD_OFFSET,
    decode_scores,
    encode_scores,
    is_encodable,
)
from strandline.sources.records import (
    EXCERPT_LENGTH,
    Delimiter,
    FileColumn,
    RecordFormat,
    make_split_point,
    parse_header,
    literal_delimiter,
)
from strandline.tables import READS, READS_WITH_OFFSET

SEQUENCE_LINE, QUALITY_LINE = 1, 3

# Evidence that a quality line gives about its file's Phred offset, from weakest to strongest.
_FITS_BOTH, _LOOKS_LEGACY, _MUST_BE_STANDARD = range(3)


def _split_at_headers(body: Column) -> Column:
    """Split at each line starting with '@', unless the previous three mark it as a quality line."""

    def split_records(lines: Column) -> Column:
        return bind(
            _header_line_indices(lines), lambda starts: _slice_records(lines, starts)
        )

    return bind(_split_lines(body), split_records)


def _split_lines(body: Column) -> Column:
    return split(normalize_newlines(body), "\n")


def _header_line_indices(lines: Column) -> Column:
    return indices_where(lines, lambda i: (i == 0) | _is_header(lines, i))


def _is_header(lines: Column, index: Column) -> Column:
    line = lines[index]
    is_quality = (
        get(lines, index - 1).startswith("+")
        & get(lines, index - 3).startswith("@")
        & (length(get(lines, index - 2)) == length(line))
    )
    return line.startswith("@") & ~coalesce(is_quality, lit(False))


def _header_split_points(body: Column) -> Column:
    """Return the first and last safe split points in ``body``.

    A header is a safe split point if it and the three preceding lines are complete. The text after
    a split repeats the line before the header, since the header's record may need it for lookback.
    Text with no header, such as a file in another format, is split mid-record instead, after all
    the lines that determine how that record is parsed and excerpted.
    """

    def find_candidates(lines: Column) -> Column:
        last_full = array_size(lines) - 2

        def is_safe_mid_record(i: Column) -> Column:
            needs_lookback = get(lines, i).startswith("@") | get(
                lines, i + 1
            ).startswith("@")
            is_past_excerpt = i.between(4 + EXCERPT_LENGTH, last_full - 1)
            return is_past_excerpt & (get(lines, i - 1) != "") & ~needs_lookback

        headers = indices_where(
            lines, lambda i: i.between(4, last_full) & _is_header(lines, i)
        )
        fallback = indices_where(lines, is_safe_mid_record)
        return bind(
            headers, lambda found: when(size(found) > 0, found).otherwise(fallback)
        )

    def first_and_last(indices: Column) -> Column:
        return array_compact(array(array_min(indices), array_max(indices)))

    def to_split_points(raw_lines: Column) -> Column:
        def byte_offset(i: Column) -> Column:
            return octet_length(array_join(F.slice(raw_lines, 1, i), "\n")) + 1

        indices = bind(bind(_split_lines(body), find_candidates), first_and_last)
        return transform(
            indices, lambda i: make_split_point(byte_offset(i), byte_offset(i - 1))
        )

    return bind(split(body, "\n"), to_split_points)


def _slice_records(lines: Column, starts: Column) -> Column:
    def slice_record(start: Column, index: Column) -> Column:
        end = coalesce(get(starts, index + 1), array_size(lines))
        record_lines = F.slice(lines, start + 1, end - start)
        trimmed = lines_of(array_join(record_lines, "\n"))
        return when(element_at(lines, end) == "", trimmed).otherwise(record_lines)

    return transform(starts, slice_record)


_HEADER_DELIMITER = Delimiter(
    "\n@",
    _split_at_headers,
    lambda body: bind(_split_lines(body), _header_line_indices),
    _header_split_points,
)

_MALFORMED_CHECKS = {
    "too_few_lines": lambda lines: array_size(lines) <= QUALITY_LINE,
    "bad_quality": lambda lines: ~get(lines, QUALITY_LINE).rlike(r"\A[!-~]*+\z"),
}


def _quality_offset_evidence(lines: Column) -> Column:
    """Classify a record's quality line as evidence of the file's Phred offset.

    Phred+64 has no characters below '@', and Phred+33 rarely has any above 'J'.
    """
    quality = get(lines, QUALITY_LINE)
    return (
        when(quality.rlike("[!-?]"), _MUST_BE_STANDARD)
        .when(quality.rlike("[K-~]"), _LOOKS_LEGACY)
        .otherwise(_FITS_BOTH)
    )


_DETECTED_QUALITY_OFFSET = FileColumn(
    _quality_offset_evidence,
    lambda evidence: when(evidence == _LOOKS_LEGACY, LEGACY_OFFSET).otherwise(
        STANDARD_OFFSET
    ),
)


def fastq_format(
    quality_offset: int | Literal["detect"] = STANDARD_OFFSET,
    *,
    literal_split: bool = False,
    keep_offset: bool = False,
) -> RecordFormat:
    """Build the FASTQ record format, with a quality offset that is fixed or detected per file.

    ``literal_split`` splits at every LF followed by '@'. This drops reads whose quality line starts
    with '@' or ends in CR, and exists to reproduce tables that were built with that rule.
    With ``keep_offset``, rows have the ``READS_WITH_OFFSET`` type and include the offset used.
    """
    detect_offset = quality_offset == "detect"

    def parse(lines: Column) -> dict[str, Column]:
        sequence = get(lines, SEQUENCE_LINE)
        offset = col("quality_offset") if detect_offset else lit(quality_offset)
        return {
            **parse_header(lines[0], "@"),
            "sequence": sequence,
            "length": length(sequence).cast("bigint"),
            "quality_scores": decode_scores(get(lines, QUALITY_LINE), offset),
            "quality_offset": offset,
        }

    return RecordFormat(
        READS_WITH_OFFSET if keep_offset else READS,
        literal_delimiter("\n@") if literal_split else _HEADER_DELIMITER,
        parse,
        _MALFORMED_CHECKS,
        {"quality_offset": _DETECTED_QUALITY_OFFSET} if detect_offset else {},
    )


FASTQ = fastq_format()


def fastq_write_violations() -> dict[str, Column]:
    """Return the conditions under which a valid read would not round-trip through FASTQ."""
    seq_id = col("seq_id")
    return {
        "empty_sequence": col("sequence") == "",
        "bad_scores": ~is_encodable(col("quality_scores")),
        "bad_id": seq_id.isNull() | seq_id.contains(" "),
        "line_break_in_header": concat_ws(" ", seq_id, "description").rlike(r"[\r\n]"),
    }


def format_fastq_record() -> Column:
    """Format a read as four newline-terminated FASTQ lines.

    The result is undefined for reads that match any of ``fastq_write_violations``.
    """
    header = concat(lit("@"), concat_ws(" ", "seq_id", nullif("description", lit(""))))
    lines = header, "sequence", lit("+"), encode_scores("quality_scores")
    return concat_ws("\n", *lines, lit(""))
