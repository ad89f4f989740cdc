"""Table types, each defined by a name, a schema and row-level validation rules."""

import operator
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from functools import reduce
from string import ascii_letters

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, bool_or, coalesce, col, length, lit
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    ByteType,
    DataType,
    IntegerType,
    LongType,
    MapType,
    NullType,
    StringType,
    StructField,
    StructType,
)

from strandline.functions.letters import contains_only
from strandline.reporting import first_matching_reason

Rule = Callable[[], Column]

# Alphabets of valid DNA and protein sequences.
DNA_LETTERS = "ATGCNatgcn"
PROTEIN_LETTERS = ascii_letters + "*_"

RECORD_KEY = ("file_path", "record_id")
REGION_KEY = ("dataset_name", "genome_name", "file_name")


class TableTypeError(TypeError):
    """Raised when a table does not match the expected table type."""


@dataclass(frozen=True)
class TableType:
    """A table's schema and validation rules, applied to plain DataFrames.

    ``rules`` maps a rule name to a predicate that valid rows satisfy; a null result is a failure.
    ``unit`` lists the upsert key columns, which usually identify the source file.
    ``unit_is_key`` indicates that the upsert key is unique per row.
    """

    name: str
    schema: StructType
    rules: Mapping[str, Rule] = field(default_factory=dict)
    unit: tuple[str, ...] = ("file_path",)
    unit_is_key: bool = False

    def check_schema(self, schema: StructType) -> None:
        """Raise on missing, extra or reordered columns, or on mismatched data types.

        Nullability is ignored because a Parquet round trip does not preserve it.
        """
        expected = self.schema.simpleString()
        actual = schema.simpleString()
        if actual != expected:
            raise TableTypeError(f"a '{self.name}' table has {expected}, not {actual}")

    def check(self, df: DataFrame) -> DataFrame:
        """Validate ``df`` against this type's schema and return it unchanged."""
        self.check_schema(df.schema)
        return df

    def project(self, df: DataFrame) -> DataFrame:
        """Select this type's columns from a wider DataFrame."""
        return self.check(df.select(*self.schema.names))

    def conform(
        self, df: DataFrame, column_mapping: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Rename, select and cast the columns of an external DataFrame to match this schema.

        ``column_mapping`` maps source column names to target names. If any column needs a cast,
        the DataFrame is scanned once and rejected unless every cast is lossless.
        """
        df = df.withColumnsRenamed(dict(column_mapping or {}))
        if missing := [name for name in self.schema.names if name not in df.columns]:
            raise TableTypeError(
                f"a '{self.name}' table also needs {', '.join(missing)}"
            )
        target_schema = self.schema.toNullable()
        source_schema = df.schema.toNullable()
        cast_checks = [
            bool_or(_is_changed_by_cast(df[c.name], source_type, c.dataType)).alias(
                c.name
            )
            for c in target_schema
            if (source_type := source_schema[c.name].dataType) != c.dataType
            and source_type != NullType()
        ]
        check_results = df.agg(*cast_checks).first().asDict() if cast_checks else {}
        if lossy_columns := [
            name for name, is_lossy in check_results.items() if is_lossy
        ]:
            raise TableTypeError(
                f"a '{self.name}' table cannot hold all {', '.join(lossy_columns)} values"
            )
        return df.select(
            *(df[c.name].cast(c.dataType).alias(c.name) for c in target_schema)
        )

    def is_valid(self, rule_names: Iterable[str] | None = None) -> Column:
        """Return a non-null predicate for whether a row passes the named rules (all by default)."""
        names = self.rules if rule_names is None else rule_names
        return reduce(operator.and_, map(self.passes, names), lit(True))

    def passes(self, rule_name: str) -> Column:
        """Return a non-null predicate for whether a row passes the given rule."""
        return coalesce(self.rules[rule_name](), lit(False))

    def first_failure(self) -> Column:
        """Return the name of the first rule that a row fails, or null for a valid row."""
        return first_matching_reason({name: ~self.passes(name) for name in self.rules})


def _is_changed_by_cast(
    value: Column, source_type: DataType, target_type: DataType
) -> Column:
    round_tripped = value.try_cast(target_type).try_cast(source_type)
    return ~round_tripped.cast("string").eqNullSafe(value.cast("string"))


def build_schema(*, nullable: bool = True, **columns: DataType) -> StructType:
    """Build a schema from keyword arguments. Unlike parsing DDL, this needs no active session."""
    return StructType(
        [StructField(name, data_type, nullable) for name, data_type in columns.items()]
    )


def sequence_type(
    name: str,
    schema: StructType,
    alphabet: str,
    extra_rules: Mapping[str, Rule] | None = None,
) -> TableType:
    """Build a type for sequences over ``alphabet``, with the standard rules then ``extra_rules``.

    The standard rules are ``null`` (no validated column is null), ``letters``, ``length`` (the
    declared length matches the actual length) and, if the schema has quality scores, ``scores``
    (one per base). The last three are repeated for a second mate with the suffix ``_2``.
    """
    required: list[str] = []
    rules: dict[str, Rule] = {}
    for suffix in ("", "_2"):
        columns = [
            f"{column}{suffix}" for column in ("sequence", "length", "quality_scores")
        ]
        present = [column for column in columns if column in schema.names]
        if present:
            required += present
            rules |= {
                rule_name + suffix: rule
                for rule_name, rule in _build_mate_rules(alphabet, *present).items()
            }

    def has_no_nulls() -> Column:
        return reduce(operator.and_, (col(column).isNotNull() for column in required))

    return TableType(
        name, schema, {"null": has_no_nulls, **rules, **(extra_rules or {})}
    )


def _build_mate_rules(
    alphabet: str, sequence_col: str, length_col: str, scores_col: str = ""
) -> dict[str, Rule]:
    rules = {
        "letters": lambda: contains_only(col(sequence_col), alphabet),
        "length": lambda: length(sequence_col) == col(length_col),
    }
    if scores_col:
        rules["scores"] = lambda: array_size(scores_col) == col(length_col)
    return rules


_TEXT = StringType()
_LONG = LongType()
_SCORES = ArrayType(ByteType())
_SEQUENCE_FIELDS = {
    "seq_id": _TEXT,
    "description": _TEXT,
    "sequence": _TEXT,
    "length": _LONG,
}
_READ_FIELDS = {**_SEQUENCE_FIELDS, "quality_scores": _SCORES}
_SECOND_MATE_FIELDS = {
    "sequence_2": _TEXT,
    "length_2": _LONG,
    "quality_scores_2": _SCORES,
}
_LINEAGE_FIELDS = {"record_id": _LONG, "file_path": _TEXT}
_FEATURE_FIELDS = {
    **dict.fromkeys(REGION_KEY, _TEXT),
    "feature_type": _TEXT,
    "feature_qualifiers": MapType(_TEXT, ArrayType(_TEXT, False), False),
    "feature_start": _LONG,
    "feature_end": _LONG,
}

READS = sequence_type(
    "seq_reads", build_schema(**_READ_FIELDS, **_LINEAGE_FIELDS), DNA_LETTERS
)
READS_WITH_OFFSET = sequence_type(
    "reads_with_offset",
    build_schema(**_READ_FIELDS, quality_offset=IntegerType(), **_LINEAGE_FIELDS),
    DNA_LETTERS,
)
TRIMMED_READS = sequence_type(
    "trimmed_reads",
    build_schema(
        **_READ_FIELDS, had_adapter=BooleanType(), trim_start=_LONG, **_LINEAGE_FIELDS
    ),
    DNA_LETTERS,
)
READ_PAIRS = sequence_type(
    "read_pairs",
    build_schema(**_READ_FIELDS, **_SECOND_MATE_FIELDS, **_LINEAGE_FIELDS),
    DNA_LETTERS,
)
CONTIGS = sequence_type(
    "contigs", build_schema(**_SEQUENCE_FIELDS, **_LINEAGE_FIELDS), DNA_LETTERS
)
PROTEINS = sequence_type(
    "proteins", build_schema(**_SEQUENCE_FIELDS, **_LINEAGE_FIELDS), PROTEIN_LETTERS
)
SEQUENCE_TYPES = (READS, READ_PAIRS, CONTIGS, PROTEINS)
# Types that include every ``READS`` column; ``READS.project`` converts any of them to plain reads.
READ_TYPES = (READS, READS_WITH_OFFSET, TRIMMED_READS)

FEATURES = TableType(
    "region_features", build_schema(nullable=False, **_FEATURE_FIELDS), unit=REGION_KEY
)
INDEXED_FEATURES = TableType(
    "indexed_region_features",
    build_schema(nullable=False, **_FEATURE_FIELDS, feature_index=_LONG),
    unit=REGION_KEY,
)
FEATURE_TYPES = (FEATURES, INDEXED_FEATURES)

MALFORMED_RECORDS = TableType(
    "malformed_records",
    build_schema(
        file_path=_TEXT, record_id=_LONG, reason=_TEXT, n_lines=_LONG, excerpt=_TEXT
    ),
)
MALFORMED_LINES = TableType(
    "malformed_lines",
    build_schema(
        file_path=_TEXT, line_no=_LONG, reason=_TEXT, n_lines=_LONG, excerpt=_TEXT
    ),
)
