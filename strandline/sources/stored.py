"""Typed Parquet tables.

A stored table is a Parquet directory with a JSON metadata file holding its type and schema::

    _table_type.json
    part-*.parquet                    rows from the initial write
    batch=7/part-*.parquet            rows added later
    batch=7/_ledgers/<name>/          batch metadata, such as the files it loaded

A batch is committed atomically, ledgers included, by writing it to a hidden staging directory and
renaming that. Stored files are never modified or deleted: an upsert is a batch whose ``replaced``
ledger lists the upsert keys (the table type's ``unit``) whose earlier rows are filtered out on
read. If the key is unique, reads simply keep the latest row per key. ``compact_table`` merges all
batches and ledgers into a single batch.
"""

import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import LongType, StructField, StructType

from strandline.operators.layout import spread
from strandline.sources import filesystem
from strandline.tables import FEATURE_TYPES, REGION_KEY, TableType, TableTypeError
from strandline.workspace import run_concurrently

METADATA_FILE = "_table_type.json"
REPLACED = "replaced"
_INITIAL_BATCH_ID = -1


def read_table_metadata(spark: SparkSession, path: str) -> dict:
    """Read a stored table's metadata, including ``type``, ``schema`` (JSON) and ``properties``."""
    if not filesystem.exists(spark, f"{path}/{METADATA_FILE}"):
        if not filesystem.exists(spark, path):
            raise FileNotFoundError(f"no such table: {path}")
        raise TableTypeError(f"{path} is not a typed table: it has no {METADATA_FILE}")
    return json.loads(filesystem.read_small_file(spark, f"{path}/{METADATA_FILE}"))


def resolve_stored_type(
    spark: SparkSession, path: str, allowed_types: Sequence[TableType]
) -> TableType:
    """Return the type of a stored table, which must be one of ``allowed_types``."""
    name = read_table_metadata(spark, path)["type"]
    by_name = {table_type.name: table_type for table_type in allowed_types}
    if name not in by_name:
        raise TableTypeError(
            f"{path} holds a '{name}' table, not one of {', '.join(by_name)}"
        )
    return by_name[name]


def store_table(
    rows: DataFrame, table_type: TableType, path: str, partitions: int | None = None
) -> DataFrame:
    """Write ``rows`` as a new typed table and return the rows read back from it."""
    table_type.check(rows)
    filesystem.require_paths_absent(rows.sparkSession, path)
    spread(rows, partitions).write.parquet(path)
    table = StoredTable(rows.sparkSession, table_type, path)
    table.declare()
    return table.load()


def declare_table(spark: SparkSession, table_type: TableType, path: str) -> DataFrame:
    """Validate the schema of a Parquet directory, register it as a typed table and load it."""
    table = StoredTable(spark, table_type, path)
    table.check_files()
    table.declare()
    return table.load()


def load_table(
    spark: SparkSession, table_type: TableType, path: str, partitions: int | None = None
) -> DataFrame:
    """Load a stored table's current rows, validating its metadata and files against the type."""
    table = StoredTable(spark, table_type, path)
    rows = table.load()
    table.check_files()
    return spread(rows, partitions)


def compact_table(
    spark: SparkSession, source: str, output: str, partitions: int | None = None
) -> DataFrame:
    """Copy the current rows and the ledgers of any stored table into a new table, as one batch.

    That batch reuses the last batch ID, so a stopped load or stream can resume on the copy.
    """
    filesystem.require_paths_absent(spark, output)
    metadata = read_table_metadata(spark, source)
    is_feature_table = metadata["type"] in (
        feature_type.name for feature_type in FEATURE_TYPES
    )
    table_type = TableType(
        metadata["type"],
        StructType.fromJson(metadata["schema"]),
        unit=tuple(
            metadata.get("unit", REGION_KEY if is_feature_table else ["file_path"])
        ),
        unit_is_key=metadata.get("unit_is_key", False),
    )
    source_table, target_table = (
        StoredTable(spark, table_type, path) for path in (source, output)
    )
    rows = load_table(spark, table_type, source, partitions)
    last_batch_id = source_table.last_batch()
    if last_batch_id == _INITIAL_BATCH_ID:
        return store_table(rows, table_type, output)
    # Write the metadata last, so that a partial copy is not recognized as a table.
    commit = _PendingCommit(f"{output}/batch={last_batch_id}", last_batch_id)
    commit.write_rows(rows)
    for name, entries in source_table.current_ledgers().items():
        commit.write_ledger(name, entries)
    target_table.declare(metadata["properties"], compacted_through=last_batch_id)
    return target_table.load()


@dataclass(frozen=True)
class _PendingCommit:
    path: str
    batch: int

    def write_rows(self, rows: DataFrame) -> None:
        # Use append mode because a concurrent ledger write may have created the directory already.
        rows.write.mode("append").parquet(self.path)

    def read_rows(self, spark: SparkSession, schema: StructType) -> DataFrame:
        return spark.read.schema(schema).parquet(filesystem.literal_pattern(self.path))

    def write_ledger(self, name: str, entries: DataFrame) -> None:
        with_batch_id = entries.withColumn("batch", lit(self.batch).cast("bigint"))
        with_batch_id.write.parquet(f"{self.path}/_ledgers/{name}")


@dataclass(frozen=True)
class StoredTable:
    """A typed table that supports appends and upserts. Assumes a single writer at a time."""

    spark: SparkSession
    table_type: TableType
    path: str

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        table_type: TableType,
        path: str,
        properties: Mapping[str, str] | None = None,
    ) -> "StoredTable":
        """Open and validate the table at ``path``, or create an empty one with ``properties``."""
        table = cls(spark, table_type, path)
        has_metadata = filesystem.exists(spark, f"{path}/{METADATA_FILE}")
        if has_metadata or filesystem.has_matching_path(
            spark, table._pattern("[^_.]*")
        ):
            table.check()
        else:
            table.declare(properties)
        return table

    def declare(
        self,
        properties: Mapping[str, str] | None = None,
        compacted_through: int = _INITIAL_BATCH_ID,
    ) -> None:
        """Write the metadata file that marks the directory as a table of this type."""
        metadata = {
            "type": self.table_type.name,
            "schema": self.table_type.schema.jsonValue(),
            "unit": self.table_type.unit,
            "unit_is_key": self.table_type.unit_is_key,
            "properties": dict(properties or {}),
            "compacted_through": compacted_through,
        }
        filesystem.write_small_file(
            self.spark, f"{self.path}/{METADATA_FILE}", json.dumps(metadata)
        )

    def check(self) -> None:
        """Validate the stored type and schema. Another type is rejected even if its columns match."""
        metadata = read_table_metadata(self.spark, self.path)
        if metadata["type"] != self.table_type.name:
            raise TableTypeError(
                f"{self.path} holds a '{metadata['type']}' table, "
                f"which cannot be used as '{self.table_type.name}'"
            )
        self.table_type.check_schema(StructType.fromJson(metadata["schema"]))

    def check_files(self) -> None:
        """Reject Parquet files with a mismatched schema, such as those from an unchecked append.

        All files from one Spark write share a schema, so only the first file of each write is
        opened, along with files that follow other writers' naming conventions.
        """

        def validate_schema(path: str) -> None:
            schema = self.spark.read.parquet(filesystem.literal_pattern(path)).schema
            self.table_type.check_schema(schema)

        file_glob = "{part-00000-*,part-?.parquet,[^_.p]*.parquet}"
        sample_paths = filesystem.glob_paths(
            self.spark, self._pattern(f"{{,batch=*/}}{file_glob}")
        )
        if not sample_paths and filesystem.has_matching_path(
            self.spark, self._pattern("*.parquet")
        ):
            sample_paths = [self.path]
        run_concurrently(
            self.spark, [partial(validate_schema, path) for path in sample_paths]
        )

    def load(self) -> DataFrame:
        """Return the current rows, excluding those replaced by a later batch."""
        rows, key_cols = self.history(), self.table_type.unit
        if self.table_type.unit_is_key:
            rows = self._latest(rows)
        if self.has_ledger(REPLACED):
            replaced_keys = self.ledger(REPLACED, rows.select(*key_cols).schema)
            key_conditions = [
                rows[column] == replaced_keys[column] for column in key_cols
            ]
            rows = rows.join(
                replaced_keys,
                [*key_conditions, rows.batch < replaced_keys.batch],
                "left_anti",
            )
        return rows.drop("batch")

    def history(self) -> DataFrame:
        """Return all rows ever stored, with a ``batch`` column that supports partition pruning."""
        self.check()
        schema = self.table_type.schema

        def read_base_rows(pattern: str) -> DataFrame:
            rows = self.spark.read.schema(schema).parquet(self._pattern(pattern))
            return rows.withColumn("batch", lit(_INITIAL_BATCH_ID))

        if not filesystem.has_matching_path(self.spark, self._pattern("batch=*")):
            return read_base_rows("")
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        rows = reader.parquet(self._pattern("batch=*"))
        if filesystem.has_matching_path(self.spark, self._pattern("part-*")):
            rows = rows.unionByName(read_base_rows("part-*"))
        return rows

    def ledger(self, name: str, columns: StructType) -> DataFrame:
        """Read the given ``columns`` of a ledger across all batches, plus each row's ``batch``."""
        schema = StructType([*columns, StructField("batch", LongType())])
        if self.has_ledger(name):
            return self.spark.read.schema(schema).parquet(self._ledger_pattern(name))
        null_cols = [
            lit(None).cast(column.dataType).alias(column.name) for column in schema
        ]
        return self.spark.range(1).select(*null_cols).limit(0)

    def has_ledger(self, name: str) -> bool:
        """Return whether any batch has a ledger with this name."""
        return filesystem.has_matching_path(self.spark, self._ledger_pattern(name))

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch has been committed, in this table or before compaction."""
        if filesystem.exists(self.spark, f"{self.path}/batch={batch_id}"):
            return True
        metadata = read_table_metadata(self.spark, self.path)
        return batch_id <= metadata.get("compacted_through", _INITIAL_BATCH_ID)

    def last_batch(self) -> int:
        """Return the highest committed batch ID, or -1 if there is none."""
        batch_dirs = filesystem.glob_paths(self.spark, self._pattern("batch=*"))
        return max(
            (int(batch_dir.rpartition("=")[2]) for batch_dir in batch_dirs),
            default=_INITIAL_BATCH_ID,
        )

    def current_ledgers(self) -> dict[str, DataFrame]:
        """Return all ledgers by name, with ``replaced`` deduplicated to the latest entry per key."""
        ledger_dirs = filesystem.glob_paths(self.spark, self._ledger_pattern("*"))
        names = {ledger_dir.rpartition("/")[2] for ledger_dir in ledger_dirs}
        ledgers = {
            name: self.spark.read.parquet(self._ledger_pattern(name)) for name in names
        }
        if REPLACED in ledgers:
            ledgers[REPLACED] = self._latest(ledgers[REPLACED])
        return ledgers

    def append(self, rows: DataFrame) -> None:
        """Append rows. A table without batch partitions remains a flat Parquet directory."""
        self.check()
        if filesystem.has_matching_path(self.spark, self._pattern("batch=*")):
            self.add_batch(rows)
        else:
            self.table_type.check(rows).write.mode("append").parquet(self.path)

    def add_batch(
        self,
        rows: DataFrame,
        batch_id: int | None = None,
        ledgers: Mapping[str, DataFrame] | None = None,
    ) -> None:
        """Atomically commit rows and named ledgers as ``batch_id``, by default the next batch."""
        self.table_type.check(rows)
        with self._drafting(batch_id) as commit:
            ledger_writes = [
                partial(commit.write_ledger, *ledger)
                for ledger in (ledgers or {}).items()
            ]
            run_concurrently(
                self.spark, [partial(commit.write_rows, rows), *ledger_writes]
            )

    def upsert(
        self,
        rows: DataFrame,
        batch_id: int | None = None,
        units: DataFrame | None = None,
    ) -> None:
        """Replace all earlier rows for the keys in ``units``, by default the keys in ``rows``."""
        if units is not None:
            self.add_batch(rows, batch_id, {REPLACED: units})
        elif self.table_type.unit_is_key:
            self.add_batch(rows, batch_id)
        else:
            with self._drafting(batch_id) as commit:
                commit.write_rows(self.table_type.check(rows))
                staged_rows = commit.read_rows(rows.sparkSession, rows.schema)
                commit.write_ledger(
                    REPLACED, staged_rows.select(*self.table_type.unit).distinct()
                )

    @contextmanager
    def _drafting(self, batch_id: int | None) -> Iterator[_PendingCommit]:
        """Stage writes in a hidden directory and, on success, commit it as the given or next batch."""
        self.check()
        batch_id = self.last_batch() + 1 if batch_id is None else batch_id
        commit = _PendingCommit(f"{self.path}/_drafts/{uuid.uuid4().hex}", batch_id)
        yield commit
        filesystem.publish(self.spark, commit.path, f"{self.path}/batch={batch_id}")

    def _latest(self, rows: DataFrame) -> DataFrame:
        latest = max_by(struct(*rows.columns), "batch").alias("latest")
        return rows.groupBy(*self.table_type.unit).agg(latest).select("latest.*")

    def _pattern(self, relative_glob: str) -> str:
        return f"{filesystem.literal_pattern(self.path)}/{relative_glob}"

    def _ledger_pattern(self, name: str) -> str:
        return self._pattern(f"batch=*/_ledgers/{name}")
