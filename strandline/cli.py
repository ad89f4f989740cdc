"""Command-line interface: one subcommand per job, plus ``query`` for the predefined queries."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from strandline.jobs import annotate, delivery, exports, ingest, regions, staging
from strandline.jobs.validate import store_by_validity
from strandline.plans.catalog import all_queries
from strandline.session import build_session
from strandline.sources.fasta import FASTA_CONTIGS, FASTA_PROTEINS
from strandline.sources.fastq import FASTQ, fastq_format
from strandline.sources.genbank import GENBANK_CONTIGS
from strandline.sources.records import RecordFormat
from strandline.sources.stored import compact_table, load_table, resolve_stored_type
from strandline.streaming.arrivals import watch_files
from strandline.streaming.ingest import follow_files
from strandline.tables import (
    CONTIGS,
    FEATURE_TYPES,
    PROTEINS,
    READ_TYPES,
    READS,
    SEQUENCE_TYPES,
    TableTypeError,
)

FORMATS = {
    "fastq": FASTQ,
    "fastq-64": fastq_format(64),
    "fastq-detect": fastq_format("detect"),
    "fastq-literal": fastq_format(literal_split=True),
    "fasta-contigs": FASTA_CONTIGS,
    "fasta-proteins": FASTA_PROTEINS,
    "genbank-contigs": GENBANK_CONTIGS,
}

# Maps each export kind to its job and the table types it accepts.
EXPORTS = {
    "fastq": (exports.export_fastq, READ_TYPES),
    "fasta": (exports.export_fasta, [CONTIGS, PROTEINS, *READ_TYPES]),
    "genbank": (exports.export_genbank, FEATURE_TYPES),
    "translations": (exports.export_translations, FEATURE_TYPES),
    "regions-tsv": (exports.export_regions, FEATURE_TYPES),
    "genes-tsv": (exports.export_genes, FEATURE_TYPES),
}

_HANDLED_ERRORS = (OSError, TableTypeError, staging.StagingConflict)


def _validate(spark: SparkSession, source: str, output: str) -> None:
    """Split a stored sequence table into tables of valid and invalid rows."""
    table_type = resolve_stored_type(spark, source, SEQUENCE_TYPES + READ_TYPES)
    store_by_validity(load_table(spark, table_type, source), table_type, output)


def _pair(spark: SparkSession, source: str, output: str) -> None:
    """Pair the mate files of a stored read table into output/pairs and output/orphans."""
    reads = load_table(spark, resolve_stored_type(spark, source, READ_TYPES), source)
    ingest.pair_reads(READS.project(reads), output)


def _export(spark: SparkSession, source: str, output: str, kind: str) -> None:
    """Export a stored table as text files for other tools."""
    job, accepted_types = EXPORTS[kind]
    job(
        load_table(spark, resolve_stored_type(spark, source, accepted_types), source),
        output,
    )


def _ingest_incremental(
    spark: SparkSession, source: str, output: str, record_format: RecordFormat
) -> None:
    """Ingest files added since the last run into output/rows and output/quarantine."""
    output_dirs = (f"{output}/{name}" for name in ("checkpoint", "rows", "quarantine"))
    writer = follow_files(watch_files(spark, source), *output_dirs, record_format)
    writer.trigger(availableNow=True).start().awaitTermination()


def _annotate(
    spark: SparkSession,
    source: str,
    output: str,
    command: Sequence[str],
    timeout: float | None,
) -> None:
    """Run a program on every genome in a directory, substituting {input} and {output}."""
    annotate.annotate_genomes(
        spark, source, output, annotate.Program(command, timeout=timeout)
    )


def _query(spark: SparkSession, source: str, output: str, name: str) -> None:
    """Run a predefined query on a dataset directory and write the result as Parquet."""
    all_queries()[name](spark, source).write.parquet(output)


def _get_help_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0].replace("``", "")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="strandline", description="Sequence tables on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, job: Callable, *options: str, multi_source: bool = False
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=_get_help_summary(job), description=_get_help_summary(job)
        )
        command.set_defaults(job=job)
        command.add_argument("source", nargs="+" if multi_source else None)
        command.add_argument("output")
        if "format" in options:
            command.add_argument("--format", choices=FORMATS, default="fastq")
        if "partitions" in options:
            command.add_argument(
                "--partitions", type=int, help="number of tasks that write"
            )
        if "parts" in options:
            command.add_argument(
                "--parts", dest="n_parts", type=int, help="most files to write"
            )
        if "marker" in options:
            for flag, help_text in (
                ("--marker", "opens a member"),
                ("--separator", "ends its path"),
            ):
                command.add_argument(
                    flag, default=argparse.SUPPRESS, help=f"text that {help_text}"
                )
        return command

    add_command(
        "ingest", ingest.ingest_files, "format", "partitions", multi_source=True
    )
    add_command("ingest-pairs", ingest.ingest_pairs, "format", multi_source=True)
    add_command(
        "ingest-archives", ingest.ingest_archives, "format", "marker", multi_source=True
    )
    add_command("ingest-large", staging.ingest_large_files, "format", multi_source=True)
    add_command(
        "ingest-large-pairs", staging.ingest_large_pairs, "format", multi_source=True
    )
    add_command("clean-pairs", delivery.clean_pairs, multi_source=True).add_argument(
        "--adapter", required=True
    )
    add_command("quarantine", ingest.quarantine_malformed, "format", multi_source=True)
    add_command(
        "quarantine-archives",
        ingest.quarantine_archived,
        "format",
        "marker",
        multi_source=True,
    )
    add_command(
        "quarantine-large", staging.quarantine_large_files, "format", multi_source=True
    )
    add_command("append", staging.append_new_files, "format", multi_source=True)
    add_command("catch-up", _ingest_incremental, "format")
    add_command("pack", ingest.pack_files, "parts", "marker", multi_source=True)
    add_command("validate", _validate)
    add_command("pair", _pair)
    add_command("compact", compact_table, "partitions")
    add_command("export", _export).add_argument("kind", choices=EXPORTS)

    features_parser = add_command("features", regions.extract_features, "partitions")
    features_parser.add_argument(
        "--packed", action="store_true", help="read part files of pack-regions"
    )
    add_command("pack-regions", regions.pack_regions, "parts")
    add_command("upsert-features", regions.upsert_features)

    annotate_parser = add_command("annotate", _annotate)
    annotate_parser.add_argument(
        "command", nargs="+", help="the program and its arguments, after --"
    )
    annotate_parser.add_argument(
        "--timeout", type=float, help="seconds allowed for one genome"
    )

    query_parser = add_command("query", _query)
    query_parser.add_argument("name", choices=all_queries(), metavar="name")
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name}\n    {_get_help_summary(func)}" for name, func in all_queries().items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit code, which is 1 if the job rejects its input or output."""
    options = vars(_build_parser().parse_args(argv))
    job, source, output = (options.pop(name) for name in ("job", "source", "output"))
    if "format" in options:
        options["record_format"] = FORMATS[options.pop("format")]
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("strandline").setLevel(logging.INFO)
    try:
        job(build_session(), source, output, **options)
    except _HANDLED_ERRORS as error:
        print(f"strandline: {error}", file=sys.stderr)
        return 1
    return 0
