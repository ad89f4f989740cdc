"""Run an external annotation program on many genomes across the cluster.

The program reads and writes local files, so it must be installed on every executor, and the input
and output folders must be mounted on all of them.
"""

import json
import os
import shutil
import subprocess
import tempfile
import time
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    convert_timezone,
    count,
    count_if,
    lit,
    regexp_count,
    regexp_replace,
    timestamp_seconds,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from strandline.functions.columns import remove_prefix
from strandline.functions.paths import file_name, parent_folder
from strandline.operators import annotation
from strandline.operators.layout import get_parallelism
from strandline.reporting import log
from strandline.sources import filesystem
from strandline.sources.files import list_files

OUTCOMES_FOLDER = "_outcomes"
OUTCOME_FILE = "_outcome.json"
LOG_FILE = "_program.log"
LAUNCH_FAILURE_EXIT_CODE = 127

_OUTCOME_SCHEMA = pa.schema(
    {
        "input_path": pa.string(),
        "output_path": pa.string(),
        "started": pa.float64(),
        "finished": pa.float64(),
        "exit_code": pa.int32(),
    }
)


@dataclass(frozen=True)
class Program:
    """A command template with ``{input}`` and ``{output}`` placeholders, run without a shell.

    An attempt that exceeds ``timeout`` seconds is killed and recorded as lost, with no exit code.
    A program that fails to launch gets ``LAUNCH_FAILURE_EXIT_CODE``, following shell convention.
    """

    command: Sequence[str]
    extra_params: Sequence[str] = ()
    timeout: float | None = None

    def run(self, genome_path: Path, folder: Path) -> dict:
        """Run the program on one genome, writing all output to ``folder``."""
        arguments = [
            argument.replace("{output}", str(folder)).replace(
                "{input}", str(genome_path)
            )
            for argument in (*self.command, *self.extra_params)
        ]
        log_path = folder.parent / LOG_FILE
        started = time.time()
        with log_path.open("wb") as log_file:
            try:
                streams = {
                    "stdin": subprocess.DEVNULL,
                    "stdout": log_file,
                    "stderr": log_file,
                }
                exit_code = subprocess.call(arguments, timeout=self.timeout, **streams)
            except subprocess.TimeoutExpired:
                exit_code = None
            except OSError as error:
                log_file.write(f"{error}\n".encode())
                exit_code = LAUNCH_FAILURE_EXIT_CODE
        log_path.replace(folder / LOG_FILE)
        return {"started": started, "finished": time.time(), "exit_code": exit_code}


def list_folder(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    """List a folder's files by name, without recursing or opening them; pass DataFrames through."""
    if isinstance(source, DataFrame):
        return source
    path = col("file_path")
    folder = filesystem.qualify_path(spark, source)
    listing = list_files(spark, filesystem.literal_pattern(folder))
    return listing.where(parent_folder(path) == folder).withColumn(
        "file_path", file_name(path)
    )


class BatchPlan(NamedTuple):
    """A batch's manifest and genome count."""

    manifest: DataFrame
    n_genomes: int


def plan_batch(spark: SparkSession, source: str | DataFrame, output: str) -> BatchPlan:
    """Build the manifest for a batch that would write to the new folder ``output``.

    Output paths are relative to the parent folder of ``output``.
    """
    filesystem.require_paths_absent(spark, output)
    listing = list_folder(spark, source)
    n_genomes = annotation.genome_files(listing, output).count()
    log.info("found %d genomes", n_genomes)
    return BatchPlan(
        annotation.manifest(listing, os.path.basename(output.rstrip("/"))), n_genomes
    )


def annotate_genomes(
    spark: SparkSession,
    source: str | DataFrame,
    output: str,
    program: Program,
    batch_id: int = 0,
    include_paths: DataFrame | None = None,
) -> DataFrame:
    """Run ``program`` on every genome in a folder or file table, and return one outcome for each.

    Each genome gets its own subfolder in the new folder ``output``; genomes whose names differ only
    by extension get a suffix. Outcomes are written to ``output/_outcomes`` with the attempt log
    schema. A retried task skips genomes that already have an outcome.

    ``include_paths`` restricts the batch to the given ``file_path`` values, such as a retry list.
    """
    filesystem.require_paths_absent(spark, output)
    input_root = (
        None if isinstance(source, DataFrame) else _resolve_local_path(spark, source)
    )
    output_root = _resolve_local_path(spark, output)
    filesystem.make_directory(spark, output)

    def annotate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            outcomes = [
                _annotate_genome(row, input_root, output_root, program) for row in rows
            ]
            yield pa.RecordBatch.from_pylist(outcomes, _OUTCOME_SCHEMA)

    path = col("file_path")
    genomes = _with_unique_output_paths(list_folder(spark, source))
    if include_paths is not None:
        genomes = genomes.join(include_paths, "file_path", "left_semi").repartition(
            get_parallelism(spark), path
        )
    utc_timestamps = {
        name: convert_timezone(None, lit("UTC"), timestamp_seconds(name))
        for name in ("started", "finished")
    }
    outcomes = genomes.mapInArrow(
        annotate_partition, from_arrow_schema(_OUTCOME_SCHEMA)
    ).select(
        xxhash64(lit(batch_id), "input_path").alias("run_id"),
        lit(batch_id).cast("bigint").alias("batch_id"),
        "input_path",
        lit(" ".join(program.extra_params)).alias("extra_params"),
        utc_timestamps["started"].alias("started_at"),
        utc_timestamps["finished"].alias("finished_at"),
        "exit_code",
        utc_timestamps["finished"].alias("logged_at"),
        "output_path",
    )
    outcomes_path = f"{output}/{OUTCOMES_FOLDER}/attempts"
    outcomes.write.parquet(outcomes_path)
    stored = spark.read.schema(outcomes.schema).parquet(
        filesystem.literal_pattern(outcomes_path)
    )
    counts = stored.agg(count_if(col("exit_code") == 0), count("*")).first()
    log.info("annotated %d of %d genomes successfully", *counts)
    return stored


def count_records(files: DataFrame, output: str) -> DataFrame:
    """Count each genome's FASTA and GenBank records in a file table, without an external program.

    ``exit_code`` is 0 if the genome has records, 1 if it has none and 2 if it is unreadable, in
    which case ``n_records`` is null. ``output_path`` is the folder ``annotate_genomes`` would use.
    Only the outcomes are written, to ``output/_outcomes`` on any file system that Spark supports.
    """
    spark = files.sparkSession
    filesystem.require_paths_absent(spark, output)
    n_records = regexp_count("body", lit(r"(?md)^(?:>|LOCUS)")).cast("bigint")
    genomes = _with_unique_output_paths(
        files.select("file_path", n_records.alias("n_records"))
    )
    # Must match the escaping in ``_sanitize_folder_name``.
    escaped_path = regexp_replace("output_path", r"/(?=[%_]|\.{0,2}(?:/|\z))", "/%")
    record_count = col("n_records")
    outcomes = genomes.select(
        col("file_path").alias("input_path"),
        remove_prefix(escaped_path, "./").alias("output_path"),
        when(record_count > 0, 0)
        .when(record_count == 0, 1)
        .otherwise(2)
        .alias("exit_code"),
        "n_records",
    )
    outcomes_path = f"{output}/{OUTCOMES_FOLDER}/records"
    outcomes.write.parquet(outcomes_path)
    return spark.read.schema(outcomes.schema).parquet(
        filesystem.literal_pattern(outcomes_path)
    )


def _with_unique_output_paths(listing: DataFrame) -> DataFrame:
    """Repartition the listed genomes across all tasks and suffix any colliding output paths."""
    suffix = concat_ws("-", "extension", F.hex(xxhash64("file_path")))
    genomes = annotation.genome_files(listing, ".")
    return genomes.repartition(
        get_parallelism(listing.sparkSession), "output_path"
    ).withColumn(
        "output_path",
        concat_ws(".", "output_path", when(annotation.has_output_collision(), suffix)),
    )


def _resolve_local_path(spark: SparkSession, folder: str) -> Path:
    scheme, _, path = filesystem.qualify_path(spark, folder).partition(":")
    if scheme != "file":
        raise ValueError(f"an external program needs a mounted folder, not {folder}")
    return Path(path)


def _sanitize_folder_name(part: str) -> str:
    """Escape a path component to prevent traversal and collisions with reserved or other names."""
    return (
        f"%{part}" if part in ("", ".", "..") or part.startswith(("%", "_")) else part
    )


def _annotate_genome(
    genome: dict, input_root: Path | None, output_root: Path, program: Program
) -> dict:
    """Annotate one genome and return its outcome. The outcome file is written last, as a commit."""
    file_path = genome["file_path"]
    relative_path = Path(
        *map(_sanitize_folder_name, genome["output_path"].removeprefix("./").split("/"))
    )
    outcome_file = output_root / relative_path / OUTCOME_FILE
    if not outcome_file.exists():
        with tempfile.TemporaryDirectory(
            prefix="_attempt-", dir=output_root
        ) as temp_dir:
            results_dir = Path(temp_dir, "results")
            input_copy = Path(temp_dir, Path(file_path).name)
            results_dir.mkdir()
            if genome.get("body") is not None:
                input_copy.write_bytes(genome["body"].encode())
            outcome = program.run(
                input_root / file_path if input_root else input_copy, results_dir
            )
            shutil.copytree(
                results_dir,
                outcome_file.parent,
                copy_function=os.replace,
                dirs_exist_ok=True,
            )
            temp_file = Path(temp_dir, OUTCOME_FILE)
            temp_file.write_text(json.dumps(outcome))
            temp_file.replace(outcome_file)
    return {
        "input_path": file_path,
        "output_path": str(relative_path),
        **json.loads(outcome_file.read_text()),
    }
