"""Write a table's valid and invalid rows to two separate stored tables."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import when

from strandline.sources import filesystem
from strandline.sources.stored import declare_table
from strandline.tables import TableType


class ValidationResult(NamedTuple):
    """The rows of a validated table, split into two tables of the same type."""

    valid: DataFrame
    invalid: DataFrame

    def all_rows(self) -> DataFrame:
        """Return the union of the valid and invalid rows."""
        return self.valid.unionByName(self.invalid)


def store_by_validity(
    df: DataFrame, table_type: TableType, output: str
) -> ValidationResult:
    """Write ``output/verdict=valid`` and ``output/verdict=invalid`` in one pass over ``df``."""
    spark = df.sparkSession
    filesystem.require_paths_absent(spark, output)
    verdict = when(table_type.is_valid(), "valid").otherwise("invalid")
    validated_df = table_type.check(df).withColumn("verdict", verdict)
    validated_df.write.partitionBy("verdict").parquet(output)
    partition_paths = (f"{output}/verdict={name}" for name in ValidationResult._fields)
    return ValidationResult(
        *(declare_table(spark, table_type, path) for path in partition_paths)
    )
