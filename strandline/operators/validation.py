"""Filter and count rows by a table type's validation rules. All checks run in the scan stage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    count,
    count_if,
    explode,
    lit,
    struct,
)

from strandline.functions.letters import first_invalid_position
from strandline.operators.copies import deduplicate_by_key
from strandline.tables import READ_PAIRS, RECORD_KEY, TableType


def filter_valid(df: DataFrame, table_type: TableType) -> DataFrame:
    """Return the rows that pass every rule, as a table of the same type."""
    return table_type.check(df).where(table_type.is_valid())


def filter_invalid(df: DataFrame, table_type: TableType) -> DataFrame:
    """Return exactly the rows that ``filter_valid`` drops."""
    return table_type.check(df).where(~table_type.is_valid())


def select_valid_records(
    df: DataFrame, table_type: TableType, *columns: str | Column
) -> DataFrame:
    """Select the key and ``columns`` of each valid record, deduplicating repeated appends.

    Rows with the same key are treated as duplicates, and only those rows are shuffled.
    """
    # The generator blocks predicate pushdown, so rules run after deduplication splits the rows
    # rather than on the full input of both branches.
    validated = table_type.check(deduplicate_by_key(df, RECORD_KEY)).withColumn(
        "_is_valid", explode(array(table_type.is_valid()))
    )
    return validated.where("_is_valid").select(*RECORD_KEY, *columns)


def _validity_counts() -> list[Column]:
    is_valid = col("is_valid")
    return [count_if(is_valid).alias("n_valid"), count_if(~is_valid).alias("n_invalid")]


def count_valid(df: DataFrame, table_type: TableType, *group_cols: str) -> DataFrame:
    """Return ``n_valid`` and ``n_invalid`` for the whole table, or grouped by ``group_cols``."""
    validated = table_type.check(df).select(
        *group_cols, table_type.is_valid().alias("is_valid")
    )
    return validated.groupBy(*group_cols).agg(*_validity_counts())


def count_failures_by_file(df: DataFrame, table_type: TableType) -> DataFrame:
    """Count valid rows and per-rule failures for each file of a sequence table or stream.

    A row with a missing value counts toward ``n_null`` and no other rule. Any other row may fail
    several rules.
    """
    rule_results = struct(
        *(table_type.passes(name).alias(name) for name in table_type.rules)
    )
    validated = table_type.check(df).select("file_path", rule_results.alias("passes"))
    passed_by_rule = {name: col("passes")[name] for name in table_type.rules}
    all_passed = array_min(array(*passed_by_rule.values()))
    is_complete = passed_by_rule.pop("null", lit(True))
    return (
        validated.withColumn("is_valid", all_passed)
        .groupBy("file_path")
        .agg(
            count("*").alias("n_rows"),
            *_validity_counts(),
            count_if(~is_complete).alias("n_null"),
            *(
                count_if(is_complete & ~passed).alias(f"n_bad_{name}")
                for name, passed in passed_by_rule.items()
            ),
        )
    )


def validate_sequences(
    df: DataFrame, table_type: TableType, alphabet: str
) -> DataFrame:
    """Report each row's first position outside ``alphabet`` and whether its length is valid."""
    return table_type.check(df).select(
        *RECORD_KEY,
        "seq_id",
        first_invalid_position(col("sequence"), alphabet).alias("first_bad_position"),
        table_type.passes("length").alias("length_ok"),
        table_type.is_valid().alias("is_valid"),
    )


def validate_mates(pairs: DataFrame) -> DataFrame:
    """Report which mates of each read pair are valid."""
    return READ_PAIRS.check(pairs).select(
        *RECORD_KEY,
        "seq_id",
        READ_PAIRS.is_valid(["letters", "length", "scores"]).alias("mate_1_valid"),
        READ_PAIRS.is_valid(["letters_2", "length_2", "scores_2"]).alias(
            "mate_2_valid"
        ),
        READ_PAIRS.is_valid().alias("is_valid"),
    )
