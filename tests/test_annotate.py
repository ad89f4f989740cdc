"""Tests for batch annotation, using synthetic genomes and a shell script as a stub annotator."""

import pytest

from strandline.jobs.annotate import (
    LOG_FILE,
    Program,
    annotate_genomes,
    list_folder,
    plan_batch,
)
from strandline.jobs.annotate import _annotate_genome as attempt
from strandline.operators.annotation import (
    summarize_batches,
    summarize_cost_by_params,
    count_hourly_outcomes,
    find_genomes_to_retry,
)
from strandline.plans.annotation import genome_batch_annotate
from strandline.sources.dataset import read_table
from tests.brute_force import files
from tests.support import Dataset, assert_same_rows, collect_rows, settings, write_files

SCRIPT = 'echo "$3"; case "$1" in *slow*) exec sleep 30;; esac; test -s "$1" && cp "$1" "$2/copy"'
COPY_PROGRAM = Program(
    ["sh", "-c", SCRIPT, "sh", "{input}", "{output}"], ["--fast"], timeout=3
)


@pytest.fixture
def folder(tmp_path):
    genomes = {
        "a.fa": ">a",
        "a.gb": "LOCUS a",
        "b; c.faa": ">b",
        "empty.fa": "",
        "slow.fa": ">s",
    }
    return str(
        write_files(tmp_path / "in", genomes | {"notes.txt": "x", "deeper/d.fa": ">d"})
    )


def test_without_program_counts_records_in_spark_and_writes_one_table(spark, tmp_path):
    genomes = {
        "x/a.fa": (">a\r\nAC>\r>\r\n>b\r\nGT", 0, 2),
        "x/a.gb": ("LOCUS a\n//\nLOCUS b\n//\nLOCUS c", 0, 3),
        "x/../c.fa": ("no header", 1, 0),
        "_y//%d.fa": (None, 2, None),
    }
    rows = [(path, genome[0]) for path, genome in genomes.items()] + [
        ("notes.txt", ">n")
    ]
    files_df = spark.createDataFrame(rows, "file_path string, body string")
    files_df.write.parquet(f"{tmp_path}/genome_files.parquet")
    result_df = genome_batch_annotate(spark, str(tmp_path), output=f"{tmp_path}/out")
    expected = [(path, *genome[1:]) for path, genome in genomes.items()]
    assert_same_rows(result_df.select("input_path", "exit_code", "n_records"), expected)
    assert [path.name for path in (tmp_path / "out").iterdir()] == ["_outcomes"]
    grep_program = Program(["grep", "-c", "-E", "^(>|LOCUS)", "{input}"])
    grep_result_df = genome_batch_annotate(spark, str(tmp_path), grep_program)
    assert_same_rows(result_df.drop("n_records"), collect_rows(grep_result_df))


def test_manifest_lists_only_top_level_genome_files(spark, tmp_path, folder):
    manifest_df, n_genomes = plan_batch(spark, folder, f"{tmp_path}/results")
    assert_same_rows(
        manifest_df.select("file_path", "size_bytes", "output_path", "collides"),
        [
            ("a.fa", 2, "results/a", True),
            ("a.gb", 7, "results/a", True),
            ("b; c.faa", 2, "results/b; c", False),
            ("empty.fa", 0, "results/empty", False),
            ("slow.fa", 2, "results/slow", False),
        ],
    )
    assert n_genomes == 5
    with pytest.raises(FileExistsError):
        plan_batch(spark, folder, folder)


def test_outcomes_are_logged_and_used_for_summary_and_retries(spark, tmp_path, folder):
    output_dir = tmp_path / "out"
    log_df = annotate_genomes(spark, folder, str(output_dir), COPY_PROGRAM, batch_id=4)
    outcomes = {row.input_path: row for row in log_df.collect()}
    exit_codes = {name: row.exit_code for name, row in outcomes.items()}
    assert exit_codes == {
        "a.fa": 0,
        "a.gb": 0,
        "b; c.faa": 0,
        "empty.fa": 1,
        "slow.fa": None,
    }
    assert (output_dir / outcomes["a.fa"].output_path / "copy").read_text() == ">a"
    assert (output_dir / outcomes["a.gb"].output_path / "copy").read_text() == "LOCUS a"
    assert (output_dir / "b; c" / LOG_FILE).read_text() == "--fast\n"
    assert collect_rows(summarize_batches(log_df)) == [(4, 5, 3, 2, 5)]
    to_retry_df = find_genomes_to_retry(list_folder(spark, folder), log_df, "out")
    assert_same_rows(to_retry_df.select("file_path"), [("empty.fa",), ("slow.fa",)])
    retry_log_df = annotate_genomes(
        spark, folder, f"{tmp_path}/again", Program(["true"]), 5, to_retry_df
    )
    assert_same_rows(
        retry_log_df.select("input_path", "exit_code"),
        [("empty.fa", 0), ("slow.fa", 0)],
    )


def test_task_retry_skips_completed_genome(tmp_path):
    genome = {"file_path": "x/a.fa", "output_path": "./x/a", "body": ">a"}
    first_outcome = attempt(genome, None, tmp_path, COPY_PROGRAM)
    assert first_outcome["exit_code"] == 0
    assert attempt(genome, None, tmp_path, Program(["false"])) == first_outcome


def test_missing_program_fails_and_edge_case_output_paths_do_not_collide(tmp_path):
    genomes = [
        {"file_path": "c.fa", "output_path": f"./x/{segment}/c"}
        for segment in ("..", "__", "%..", "", ".")
    ]
    outcomes = [
        attempt(genome, None, tmp_path, Program(["no-such-program"]))
        for genome in genomes
    ]
    assert {outcome["exit_code"] for outcome in outcomes} == {127}
    assert len({outcome["output_path"] for outcome in outcomes}) == len(genomes)


def test_timestamps_are_utc_across_dst_change_in_session_time_zone(
    spark, awkward_dataset
):
    log_df = read_table(spark, awkward_dataset, "annotation_runs")
    dataset = Dataset(awkward_dataset)
    with settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        assert_same_rows(
            summarize_cost_by_params(log_df), files.annotation_cost_by_params(dataset)
        )
        assert_same_rows(
            count_hourly_outcomes(log_df),
            files.stream_annotation_outcomes_hourly(dataset),
        )
