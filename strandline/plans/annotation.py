"""Queries that plan, run and summarize batch annotations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from strandline.functions.paths import extension
from strandline.jobs.annotate import (
    Program,
    annotate_genomes,
    count_records,
    plan_batch,
)
from strandline.operators import annotation
from strandline.operators.versions import find_duplicate_files
from strandline.sources.dataset import read_table
from strandline.sources.fasta import CONTIG_EXTENSIONS, FASTA_CONTIGS
from strandline.sources.genbank import GENBANK_CONTIGS, GENBANK_EXTENSIONS
from strandline.sources.records import parse_files
from strandline.workspace import new_scratch_path

OUTPUT_FOLDER = "out"


def _new_output_path(spark: SparkSession) -> str:
    return f"{new_scratch_path(spark, 'annotation')}/{OUTPUT_FOLDER}"


def genome_batch_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a batch annotation manifest from the genome file listing, without opening any file.

    Returns one row per GenBank or FASTA file with its output path, the number of genomes in its
    directory, and whether its output path collides with another genome's.
    """
    genomes = read_table(spark, data_dir, "genome_files")
    return plan_batch(spark, genomes, _new_output_path(spark)).manifest


def genome_batch_annotate(
    spark: SparkSession,
    data_dir: str,
    program: Program | None = None,
    output: str | None = None,
) -> DataFrame:
    """Count the records of each genome, or run the given annotation program on each.

    Returns one row per genome with its own output path and exit code. By default, Spark computes
    ``n_records`` and writes only the run results; see ``count_records``. A ``program`` writes regular
    files, so pass a mounted ``output`` directory if the checkpoint directory is not mounted.
    """
    genomes = read_table(spark, data_dir, "genome_files")
    output = output or _new_output_path(spark)
    succeeded = col("exit_code").eqNullSafe(0).alias("succeeded")
    columns = "input_path", "output_path", "exit_code", succeeded
    if program is None:
        return count_records(genomes, output).select(*columns, "n_records")
    return annotate_genomes(spark, genomes, output, program).select(*columns)


def annotation_batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many genomes each logged batch processed successfully.

    Returns one row per batch. Only the latest attempt counts for a genome that was retried.
    """
    return annotation.summarize_batches(read_table(spark, data_dir, "annotation_runs"))


def annotation_retry_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the genomes that a restarted batch still has to process.

    Returns one row per genome that was never run, failed its latest attempt, or has changed since
    its last successful run.
    """
    genomes = read_table(spark, data_dir, "genome_files")
    run_log = read_table(spark, data_dir, "annotation_runs")
    return annotation.find_genomes_to_retry(genomes, run_log, OUTPUT_FOLDER)


def annotation_cost_by_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the program's parameter sets by outcome and run time, to size batches and timeouts.

    Returns one row per set of extra parameters; see ``summarize_cost_by_params``.
    """
    return annotation.summarize_cost_by_params(
        read_table(spark, data_dir, "annotation_runs")
    )


def genome_duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate genome files so that each genome is annotated only once.

    Returns one row per DNA file with at least one sequence. Files are duplicates if they contain the
    same sequences, regardless of names or format (FASTA or GenBank); see ``find_duplicate_files``.
    """
    files = read_table(spark, data_dir, "genome_files")
    file_extension = extension(col("file_path"))
    fasta_contigs = parse_files(
        files.where(file_extension.isin(*CONTIG_EXTENSIONS)), FASTA_CONTIGS
    )
    genbank_contigs = parse_files(
        files.where(file_extension.isin(*GENBANK_EXTENSIONS)), GENBANK_CONTIGS
    )
    return find_duplicate_files(fasta_contigs.unionByName(genbank_contigs))
