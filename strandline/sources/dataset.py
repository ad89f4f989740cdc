"""Readers for a dataset: a directory with one ``<name>.parquet`` table per input type."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from strandline.tables import CONTIGS, FEATURES, PROTEINS, READ_PAIRS, READS

TYPED_TABLES = {
    table.name: table for table in (READS, READ_PAIRS, CONTIGS, PROTEINS, FEATURES)
}

SCHEMAS = {
    "fastq_files": "file_path string, modified_at timestamp_ntz, body string",
    **dict.fromkeys(
        ("fastq_blocks", "fastq_mate_blocks", "fasta_blocks"),
        "file_path string, block_no bigint, body string",
    ),
    "archive_files": "file_path string, kind string, body string",
    "region_files": "file_path string, modified_at timestamp_ntz, body string",
    "genome_files": "file_path string, size_bytes bigint, modified_at timestamp_ntz, body string",
    "annotation_runs": (
        "run_id bigint, batch_id bigint, input_path string, extra_params string, "
        "started_at timestamp_ntz, finished_at timestamp_ntz, exit_code int, "
        "logged_at timestamp_ntz"
    ),
    "ingest_requests": (
        "request_id bigint, run_dir string, file_path string, requested_at timestamp_ntz"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset table. Sequence and feature tables are checked against their table type."""
    path = f"{data_dir}/{name}.parquet"
    if name in TYPED_TABLES:
        return TYPED_TABLES[name].check(spark.read.parquet(path))
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_archives(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Read a dataset's archive files of the given ``kind``, either 'fastq' or 'regions'."""
    return read_table(spark, data_dir, "archive_files").where(col("kind") == kind)
