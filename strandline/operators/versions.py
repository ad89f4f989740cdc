"""Compare files by content. Only row digests are shuffled."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    lit,
    map_entries,
    sha2,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
)
from pyspark.sql.types import MapType, StructField

from strandline.functions.columns import set_hash
from strandline.functions.letters import ascii_upper
from strandline.operators.skew import salted_join, with_group_aggregates
from strandline.tables import TableType
from strandline.workspace import materialize


def _digest(text: Column) -> Column:
    return unhex(sha2(text, 256)).alias("digest")


def _row_digests(df: DataFrame, table_type: TableType) -> DataFrame:
    def canonicalize(field: StructField) -> Column | str:
        if isinstance(field.dataType, MapType):
            return sort_array(map_entries(field.name)).alias(field.name)
        return field.name

    row_json = to_json(struct(*map(canonicalize, table_type.schema)))
    return table_type.project(df).select(*table_type.unit, _digest(row_json))


def diff_by_file(
    existing: DataFrame, incoming: DataFrame, table_type: TableType
) -> DataFrame:
    """Compare the rows of each incoming file with the existing rows for that file.

    ``n_same``, ``n_added`` and ``n_removed`` count distinct rows, and ``status`` is 'new',
    'unchanged' or 'changed'. Files that appear only in ``existing`` are omitted.
    """
    file_key = table_type.unit
    new_digests = materialize(_row_digests(incoming, table_type), "delivered-digests")
    old_digests = salted_join(
        _row_digests(existing, table_type),
        new_digests.select(*file_key).distinct(),
        file_key,
    )
    all_digests = new_digests.withColumn("is_new", lit(True)).unionByName(
        old_digests.withColumn("is_new", lit(False))
    )
    only_new = col("only_new")
    only_old = col("only_old")
    n_same, n_added, n_removed = map(
        count_if, (~only_new & ~only_old, only_new, only_old)
    )
    status = when(n_same + n_removed == 0, "new").when(
        n_added + n_removed == 0, "unchanged"
    )
    return (
        all_digests.groupBy(*file_key, "digest")
        .agg(
            bool_and("is_new").alias("only_new"), (~bool_or("is_new")).alias("only_old")
        )
        .groupBy(*file_key)
        .agg(
            status.otherwise("changed").alias("status"),
            n_same.alias("n_same"),
            n_added.alias("n_added"),
            n_removed.alias("n_removed"),
        )
    )


def find_duplicate_files(sequences: DataFrame) -> DataFrame:
    """Group files that contain the same set of non-empty sequences.

    Names, order, case and line width are ignored. Returns one row per ``file_path`` with its
    ``n_sequences``, the ``first_path`` of its group and the group size ``n_copies``.
    """
    file_hashes = materialize(
        sequences.where(col("length") > 0)
        .select("file_path", _digest(ascii_upper(col("sequence"))))
        .distinct()
        .groupBy("file_path")
        .agg(count("*").alias("n_sequences"), set_hash("digest").alias("content")),
        "file-contents",
    )
    aggregates = F.min("file_path").alias("first_path"), count("*").alias("n_copies")
    return with_group_aggregates(file_hashes, ["content"], *aggregates).drop("content")
