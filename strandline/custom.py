"""Formats and rules from plain Python functions, for logic that column expressions cannot state.

The functions run row by row on Arrow batches, so prefer expressions where there is a choice.
"""

from collections.abc import Callable, Mapping

import pyarrow as pa
from pyspark.sql.functions import array_size, arrow_udf, get
from pyspark.sql.types import ArrayType, BooleanType, StructType
from pyspark.sql.pandas.types import to_arrow_type

from strandline.sources.records import Delimiter, RecordFormat
from strandline.tables import RECORD_KEY, Rule, TableType

UNPARSED = "unparsed"


def python_format(
    table_type: TableType,
    delimiter: Delimiter,
    parse: Callable[[list[str]], Mapping | None],
) -> RecordFormat:
    """A format whose ``parse`` turns a record's lines into the values of ``table_type``'s columns.

    It is called once per record. If it returns None or raises a ``ValueError`` or ``LookupError``,
    the record is malformed for the reason ``unparsed``.
    """
    parsed = StructType(
        [column for column in table_type.schema if column.name not in RECORD_KEY]
    )
    one_or_none = ArrayType(parsed)

    def attempt(lines: list[str]) -> list[Mapping]:
        try:
            values = parse(lines)
        except (ValueError, LookupError):
            return []
        return [] if values is None else [values]

    @arrow_udf(one_or_none)
    def parse_each(records: pa.Array) -> pa.Array:
        return pa.array(
            list(map(attempt, records.to_pylist())), to_arrow_type(one_or_none)
        )

    return RecordFormat(
        table_type,
        delimiter,
        parse=lambda outcome: {name: get(outcome, 0)[name] for name in parsed.names},
        defects={UNPARSED: lambda outcome: array_size(outcome) == 0},
        # Marked like this, the call is not repeated for the filter on its outcome.
        decode=parse_each.asNondeterministic(),
    )


def python_rule(test: Callable[..., object], *columns: str) -> Rule:
    """A rule that a row passes if ``test`` holds for its ``columns``; a null among them fails."""

    @arrow_udf(BooleanType())
    def test_each(*arrays: pa.Array) -> pa.Array:
        rows = zip(*(array.to_pylist() for array in arrays))
        return pa.array(
            [None not in row and bool(test(*row)) for row in rows], pa.bool_()
        )

    return lambda: test_each(*columns)
