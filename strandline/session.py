"""SparkSession setup and tuning defaults. None of these settings affects job results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Static settings that cannot be changed after the session starts.
STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    # Recording a call site for every column operation makes building large expressions slow.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming and iterative jobs repeat plans, so cache generated code and share it across sessions.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
}

DEFAULT_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # 1 MB of sequence expands to a million k-mers, so even small partitions justify their own task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Cap listing parallelism; by default Spark launches one task per file matched by a glob.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "256",
    # By default a task reads at most 32 small files, which produces very small output files.
    "spark.sql.files.openCostInBytes": "1m",
    # Concurrent writers let a task write valid and invalid rows without sorting them first.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Only ASCII case conversion is needed, and ICU's tables take each executor seconds to load.
    "spark.sql.icu.caseMappings.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session, leaving master and resources to ``spark-submit`` or the caller."""
    builder = SparkSession.builder.appName("strandline")
    spark = builder.config(map={**STARTUP_CONFIG, **(settings or {})}).getOrCreate()
    apply_defaults(spark, DEFAULT_CONFIG)
    return spark


def apply_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    """Apply defaults for the config keys that are not already set, and return those keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


@contextmanager
def temporary_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Apply defaults as ``apply_defaults`` does, and unset them when the ``with`` block exits."""
    applied_keys = apply_defaults(spark, defaults)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
