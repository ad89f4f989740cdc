"""FASTA format: a '>' header line followed by a sequence that may wrap at any width."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    nullif,
    regexp_replace,
)

from strandline.sources.records import RecordFormat, parse_header, line_prefix_delimiter
from strandline.tables import CONTIGS, PROTEINS

CONTIG_EXTENSIONS = ("fa", "fasta")
PROTEIN_EXTENSIONS = ("faa",)
LINE_WIDTH = 60


def _parse_record(lines: Column) -> dict[str, Column]:
    sequence = array_join(F.slice(lines, 2, array_size(lines)), "")
    return {
        **parse_header(lines[0], ">"),
        "sequence": sequence,
        "length": length(sequence).cast("bigint"),
    }


FASTA_CONTIGS = RecordFormat(CONTIGS, line_prefix_delimiter(">"), _parse_record)
FASTA_PROTEINS = RecordFormat(PROTEINS, line_prefix_delimiter(">"), _parse_record)


def format_fasta_record(width: int = LINE_WIDTH) -> Column:
    """Format a sequence row as a FASTA record, without the trailing newline.

    Whitespace in the ID is replaced with '_' and line breaks in the description with spaces, so
    that the header remains a single line whose first word is the ID.
    """
    seq_id = regexp_replace(coalesce("seq_id", lit("")), r"\s", "_")
    description = nullif(regexp_replace("description", r"[\r\n]", " "), lit(""))
    wrapped = regexp_replace("sequence", f"(.{{{width}}})(?=.)", "$1\n")
    return concat(lit(">"), concat_ws(" ", seq_id, description), lit("\n"), wrapped)
