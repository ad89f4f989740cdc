"""Repartitioning helpers for steps that are far more expensive than their input size suggests."""

from pyspark.sql import Column, DataFrame, SparkSession

_PARTITION_SETTINGS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)


def get_parallelism(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, with a minimum of one per core."""
    configured = [
        int(spark.conf.get(setting, None) or 0) for setting in _PARTITION_SETTINGS
    ]
    return max(spark.sparkContext.defaultParallelism, *configured)


def fan_out(rows: DataFrame, *by: str | Column) -> DataFrame:
    """Repartition to full parallelism for expensive work; AQE will not coalesce the partitions."""
    return rows.repartition(get_parallelism(rows.sparkSession), *by)


def spread(df: DataFrame, n_partitions: int | None = None) -> DataFrame:
    """Repartition a scan if ``n_partitions`` is set; otherwise keep one task per input split."""
    return df.repartition(n_partitions) if n_partitions else df
