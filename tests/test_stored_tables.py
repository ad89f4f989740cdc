"""Tests for typed Parquet tables: writes, reads, schema validation, appends and upserts."""

import pytest
from pyspark.sql.functions import col, lit, raise_error

from strandline.jobs.validate import store_by_validity
from strandline.sources.dataset import read_table
from strandline.sources.stored import (
    StoredTable,
    compact_table,
    declare_table,
    read_table_metadata,
    load_table,
    store_table,
)
from strandline.tables import (
    CONTIGS,
    PROTEINS,
    READ_PAIRS,
    READS,
    TableType,
    TableTypeError,
)
from tests.support import assert_same_rows, collect_rows


def contigs(spark, *rows):
    records = [("c", "", seq, len(seq), 0, path) for path, seq in rows]
    return spark.createDataFrame(records, CONTIGS.schema)


def test_table_round_trips_with_different_partition_counts(
    spark, awkward_dataset, tmp_path
):
    pairs_df = read_table(spark, awkward_dataset, "read_pairs")
    path = tmp_path / "odd [name]"
    store_table(pairs_df, READ_PAIRS, str(path), partitions=3)
    loaded_df = load_table(spark, READ_PAIRS, str(path), partitions=5)
    assert len(list(path.glob("part-*"))) == 3 and loaded_df.rdd.getNumPartitions() == 5
    assert loaded_df.schema == pairs_df.schema
    assert_same_rows(loaded_df, pairs_df)
    assert (
        read_table_metadata(spark, str(path))["schema"] == READ_PAIRS.schema.jsonValue()
    )


def test_store_table_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        store_table(contigs(spark), CONTIGS, str(tmp_path))


def test_type_mismatch_error_names_both_types(spark, tmp_path):
    store_table(contigs(spark), CONTIGS, f"{tmp_path}/t")
    with pytest.raises(TableTypeError, match="'contigs'.*'proteins'"):
        load_table(spark, PROTEINS, f"{tmp_path}/t")
    with pytest.raises(TableTypeError, match="quality_scores"):
        load_table(spark, TableType("contigs", READS.schema), f"{tmp_path}/t")


def test_rejects_untyped_parquet_and_missing_tables(spark, tmp_path):
    contigs(spark, ("f", "A")).write.parquet(f"{tmp_path}/plain")
    for open_table in (load_table, StoredTable.open):
        with pytest.raises(TableTypeError, match="not a typed table"):
            open_table(spark, CONTIGS, f"{tmp_path}/plain")
    with pytest.raises(FileNotFoundError):
        load_table(spark, CONTIGS, f"{tmp_path}/missing")


@pytest.mark.parametrize(
    "change",
    [
        lambda df: df.drop("length"),
        lambda df: df.withColumn("extra", lit(1)),
        lambda df: df.select(*reversed(df.columns)),
        lambda df: df.withColumn("length", col("length").cast("int")),
    ],
    ids=["missing", "extra", "reordered", "retyped"],
)
def test_rejects_schema_mismatch_on_write_and_load(spark, tmp_path, change):
    with pytest.raises(TableTypeError):
        store_table(change(contigs(spark)), CONTIGS, f"{tmp_path}/t")
    assert not (tmp_path / "t").exists()
    stored_df = store_table(contigs(spark, ("f", "A")), CONTIGS, f"{tmp_path}/t")
    for open_table, name in ((load_table, "t"), (declare_table, "plain")):
        change(stored_df).write.mode("append").parquet(f"{tmp_path}/{name}")
        with pytest.raises(TableTypeError):
            open_table(spark, CONTIGS, f"{tmp_path}/{name}")


def test_conform_rejects_lossy_casts(spark):
    df = contigs(spark, ("f", "ACG"))
    assert_same_rows(CONTIGS.conform(df.withColumn("length", lit(3.0))), df)
    for length in (3.9, 1e30, "three"):
        with pytest.raises(TableTypeError, match="length"):
            CONTIGS.conform(df.withColumn("length", lit(length)))


def test_upsert_replaces_rows_by_source_file_without_rewriting_part_files(
    spark, tmp_path
):
    path = tmp_path / "t"
    store_table(
        contigs(spark, ("a", "A"), ("a", "AA"), ("b", "C"), ("c", "G")),
        CONTIGS,
        str(path),
    )
    original_files = {file: file.read_bytes() for file in path.glob("part-*")}
    table = StoredTable.open(spark, CONTIGS, str(path))
    table.append(contigs(spark, ("d", "N")))
    table.upsert(contigs(spark, ("a", "T"), ("e", "T")))
    table.upsert(contigs(spark), units=contigs(spark, ("b", "")).select("file_path"))
    table.upsert(contigs(spark, ("e", "TT")))
    table.append(contigs(spark, ("b", "CC")))
    expected = [("a", "T"), ("b", "CC"), ("c", "G"), ("d", "N"), ("e", "TT")]
    loaded_df = load_table(spark, CONTIGS, str(path))
    assert_same_rows(loaded_df.select("file_path", "sequence"), expected)
    assert_same_rows(compact_table(spark, str(path), f"{tmp_path}/compact"), loaded_df)
    assert [batch_dir.name for batch_dir in tmp_path.glob("compact/batch=*")] == [
        "batch=3"
    ]
    assert original_files == {file: file.read_bytes() for file in original_files}


def test_batch_that_fails_after_writing_rows_is_not_committed(spark, tmp_path):
    table = StoredTable.open(spark, CONTIGS, str(tmp_path))
    table.add_batch(contigs(spark, ("a", "A")))
    failing_df = spark.range(1).select(
        raise_error("stop").cast("string").alias("file_path")
    )
    with pytest.raises(Exception, match="stop"):
        table.upsert(contigs(spark, ("a", "T")), units=failing_df)
    assert collect_rows(table.load(), "sequence") == [("A",)]
    table.upsert(contigs(spark, ("a", "T")))
    assert collect_rows(table.load(), "sequence") == [("T",)]


def test_store_by_validity_writes_both_typed_tables_when_one_is_empty(spark, tmp_path):
    store_by_validity(contigs(spark, ("a", "ACGT")), CONTIGS, f"{tmp_path}/t")
    assert load_table(spark, CONTIGS, f"{tmp_path}/t/verdict=valid").count() == 1
    assert load_table(spark, CONTIGS, f"{tmp_path}/t/verdict=invalid").count() == 0
