"""Streaming aggregations. Each micro-batch upserts only the summary rows it changed."""

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, LongType, StringType, TimestampNTZType
from pyspark.sql.streaming import DataStreamWriter

from strandline.operators.annotation import count_hourly_outcomes, get_latest_status
from strandline.operators.validation import count_failures_by_file
from strandline.sources.stored import StoredTable
from strandline.streaming.sinks import foreach_batch_idempotent
from strandline.tables import READS, TableType, build_schema


def _summary_type(name: str, **columns: DataType) -> TableType:
    """Build a table type whose primary key is its first column."""
    return TableType(
        name, build_schema(**columns), unit=(next(iter(columns)),), unit_is_key=True
    )


def _count_fields(*names: str) -> dict[str, DataType]:
    return {f"n_{name}": LongType() for name in names}


READ_QUALITY = _summary_type(
    "read_quality_by_file",
    file_path=StringType(),
    **_count_fields(
        "rows", "valid", "invalid", "null", "bad_letters", "bad_length", "bad_scores"
    ),
)
HOURLY_OUTCOMES = _summary_type(
    "hourly_annotation_outcomes",
    hour_start=TimestampNTZType(),
    **_count_fields("attempts", "succeeded", "failed", "lost"),
)
GENOME_STATUS = _summary_type(
    "annotation_status",
    input_path=StringType(),
    run_id=LongType(),
    batch_id=LongType(),
    started_at=TimestampNTZType(),
    status=StringType(),
)


def _upsert_summary(
    summary_df: DataFrame, checkpoint: str, table_type: TableType, output: str
) -> DataStreamWriter:
    table = StoredTable.open(summary_df.sparkSession, table_type, output)
    return foreach_batch_idempotent(
        summary_df, checkpoint, [table], table.upsert
    ).outputMode("update")


def monitor_reads(reads: DataFrame, checkpoint: str, output: str) -> DataStreamWriter:
    """Maintain a ``READ_QUALITY`` table of running valid-read and rule-failure counts per file."""
    return _upsert_summary(
        count_failures_by_file(reads, READS), checkpoint, READ_QUALITY, output
    )


def monitor_outcomes(log: DataFrame, checkpoint: str, output: str) -> DataStreamWriter:
    """Maintain an ``HOURLY_OUTCOMES`` table. Late rows update their hour; duplicates are ignored."""
    return _upsert_summary(
        count_hourly_outcomes(log), checkpoint, HOURLY_OUTCOMES, output
    )


def monitor_status(log: DataFrame, checkpoint: str, output: str) -> DataStreamWriter:
    """Maintain a ``GENOME_STATUS`` table. A late-arriving attempt never overwrites a newer one."""
    return _upsert_summary(get_latest_status(log), checkpoint, GENOME_STATUS, output)
