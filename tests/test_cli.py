"""Tests for the CLI, run against the shared SparkSession."""

import pytest

from strandline.cli import main
from strandline.plans.catalog import all_queries
from strandline.sources.stored import load_table
from strandline.tables import INDEXED_FEATURES, READ_PAIRS, READS
from tests.support import assert_same_rows, collect_rows, write_files

# Synthetic input files: one valid and one invalid read, and a region with a single gene.
FILES = {
    "reads/a.fq": "@good\nACGT\n+\nIIII\n@bad\nACXT\n+\nIIII\n",
    "results/soil/g1/c.region001.gbk": "FEATURES\n     gene            3..9\n//\n",
    "genomes/g1.fa": ">c1\nACGT\n",
}


@pytest.fixture
def folder(spark, tmp_path):
    return write_files(tmp_path, FILES)


def test_pack_ingest_and_validate_reads(spark, folder):
    assert (
        main(["pack", f"{folder}/reads/*.fq", f"{folder}/archive", "--parts", "1"]) == 0
    )
    assert main(["ingest-archives", f"{folder}/archive/part-*", f"{folder}/table"]) == 0
    assert main(["validate", f"{folder}/table", f"{folder}/checked"]) == 0
    valid_df = load_table(spark, READS, f"{folder}/checked/verdict=valid")
    assert collect_rows(valid_df, "seq_id") == [("good",)]


def test_stage_and_pair_large_mate_files(spark, folder):
    mate_files = {
        "s_R1.fq": "@r/1\nA\n+\nI\n",
        "s_R2.fq": "@r/2\nC\n+\nI\n",
        "x.fq": "@r\nG\n+\nI\n",
    }
    paths = [str(write_files(folder, mate_files) / name) for name in mate_files]
    assert main(["ingest-large", *paths, f"{folder}/staged"]) == 0
    assert main(["pair", f"{folder}/staged", f"{folder}/paired"]) == 0
    pairs_df = load_table(spark, READ_PAIRS, f"{folder}/paired/pairs")
    assert collect_rows(pairs_df, "seq_id", "sequence", "sequence_2") == [
        ("r", "A", "C")
    ]
    assert load_table(spark, READS, f"{folder}/paired/orphans").isEmpty()


def test_format_option_selects_input_format(spark, folder):
    assert (
        main(["ingest", f"{folder}/reads/*", f"{folder}/table", "--format", "fastq-64"])
        == 0
    )
    assert load_table(spark, READS, f"{folder}/table").first().quality_scores == [9] * 4


def test_features_are_read_from_packed_part_files(spark, folder):
    assert main(["pack-regions", f"{folder}/results", f"{folder}/parts"]) == 0
    assert main(["features", f"{folder}/parts", f"{folder}/out", "--packed"]) == 0
    features_df = load_table(spark, INDEXED_FEATURES, f"{folder}/out/temp/parsed_rows")
    assert_same_rows(features_df.select("genome_name", "feature_start"), [("g1", 2)])


def test_incremental_ingest_then_compact_and_export(folder):
    catch_up_args = ["catch-up", f"{folder}/reads/*.fq", f"{folder}/live"]
    assert main(catch_up_args) == 0
    write_files(folder, {"reads/b.fq": "@late\nA\n+\n@\n"})
    assert main(catch_up_args) == 0
    assert (
        main(["compact", f"{folder}/live/rows", f"{folder}/table", "--partitions", "1"])
        == 0
    )
    assert main(["export", f"{folder}/table", f"{folder}/text", "fastq"]) == 0
    exported_text = "".join(
        part.read_text() for part in (folder / "text").glob("part-*")
    )
    good_record = "@good\nACGT\n+\nIIII\n"
    late_record = "@late\nA\n+\n@\n"
    assert exported_text in (good_record + late_record, late_record + good_record)
    assert main(["export", f"{folder}/table", f"{folder}/genes", "genes-tsv"]) == 1


def test_help_lists_all_queries(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert set(all_queries()) <= set(capsys.readouterr().out.splitlines())


def test_annotate_accepts_program_after_double_dash(folder):
    command = ["--", "cp", "-p", "{input}", "{output}/copy.fa"]
    assert main(["annotate", f"{folder}/genomes", f"{folder}/out", *command]) == 0
    assert (folder / "out/g1/copy.fa").read_text() == FILES["genomes/g1.fa"]


def test_query_writes_result(spark, sample_dataset, tmp_path):
    assert (
        main(
            ["query", sample_dataset, f"{tmp_path}/out", "sequence_tables_count_valid"]
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == 4


def test_existing_output_path_fails_with_error_message(folder, capsys):
    assert main(["ingest", f"{folder}/reads/*", f"{folder}/genomes"]) == 1
    assert "output already exists" in capsys.readouterr().err
