"""Tests for file-source streaming jobs, restarted between batches of synthetic input files."""

from datetime import datetime
from functools import partial

import pytest

from strandline.operators.pairing import summarize_pairing_progress
from strandline.sources import filesystem
from strandline.sources.archives import SEQUENCE_MARKER
from strandline.sources.files import files_at
from strandline.sources.genbank import REGION_PATTERN
from strandline.sources.stored import compact_table, load_table
from strandline.streaming import ingest, monitors
from strandline.streaming.arrivals import watch_folder, watch_table
from strandline.tables import INDEXED_FEATURES, MALFORMED_RECORDS, READ_PAIRS, READS
from tests.support import assert_same_rows, collect_rows, write_files


def run_until_idle(writer):
    writer.trigger(availableNow=True).start().awaitTermination()


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes input files and runs a job from its checkpoint until idle."""

    def write_files_and_run(job, files, pattern="*", table="table"):
        input_dir = write_files(tmp_path / "inbox", files)
        stream_df = watch_folder(spark, str(input_dir), pattern)
        run_until_idle(job(stream_df, f"{tmp_path}/checkpoint", f"{tmp_path}/{table}"))

    return write_files_and_run


def read(seq_id, seq="A"):
    return f"@{seq_id}\n{seq}\n+\n{'I' * len(seq)}\n"


@pytest.mark.parametrize("published", [False, True], ids=["before", "after"])
def test_ingest_is_exactly_once_when_crashing_before_or_after_publish(
    spark, tmp_path, deliver, monkeypatch, published
):
    job = partial(ingest.follow_files, quarantine=f"{tmp_path}/bad")
    publish = filesystem.publish

    def fail_on_reads_publish(session, staging_path, path):
        if published or not path.endswith("table/batch=0"):
            publish(session, staging_path, path)
        if path.endswith("table/batch=0"):
            raise ConnectionError("lost")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="lost"):
        patch.setattr(filesystem, "publish", fail_on_reads_publish)
        deliver(job, {"a.fq": read("a") + "@cut\n"})
    deliver(job, {"b.fq": read("b")})
    reads_df = load_table(spark, READS, f"{tmp_path}/table")
    assert_same_rows(
        reads_df.select("file_path", "seq_id"), [("a.fq", "a"), ("b.fq", "b")]
    )
    assert collect_rows(
        load_table(spark, MALFORMED_RECORDS, f"{tmp_path}/bad"), "excerpt"
    ) == [("cut",)]


def test_new_stream_rejects_batches_from_another_checkpoint(spark, tmp_path, deliver):
    deliver(
        ingest.follow_region_files, {"d/g/c.region1.gbk": "FEATURES\n"}, REGION_PATTERN
    )
    stream_df = watch_folder(spark, f"{tmp_path}/inbox", REGION_PATTERN)
    with pytest.raises(FileExistsError, match="did not come from"):
        ingest.follow_region_files(stream_df, f"{tmp_path}/other", f"{tmp_path}/table")


@pytest.mark.parametrize("table", ["table", "compacted"])
def test_archive_member_is_replaced_only_by_higher_ranked_duplicate(
    spark, tmp_path, deliver, table
):
    job = partial(
        ingest.follow_archives,
        reread=partial(files_at, spark, folder=f"{tmp_path}/inbox"),
    )

    def make_archive(**members):
        return "".join(
            f"{SEQUENCE_MARKER}{path}\n{text}\n" for path, text in members.items()
        )

    paths = ["longer", "shorter", "earlier", "later", "same", "spoilt"]
    initial_members = dict.fromkeys(paths, read("m", "AA"))
    deliver(job, {"part-0": make_archive(**initial_members)})
    compact_table(spark, f"{tmp_path}/table", f"{tmp_path}/compacted")
    second_archive = make_archive(
        longer=read("z", "AAA"),
        shorter=read("a"),
        earlier=read("a", "AA"),
        later=read("z", "AA"),
        same=read("m", "AA"),
        spoilt="a longer text without any read",
    )
    deliver(job, {"part-1": second_archive}, table=table)
    assert (
        "body"
        not in spark.read.parquet(f"{tmp_path}/{table}/batch=*/_ledgers/*").columns
    )
    assert_same_rows(
        load_table(spark, READS, f"{tmp_path}/{table}").select("file_path", "seq_id"),
        [
            ("longer", "z"),
            ("shorter", "m"),
            ("earlier", "a"),
            ("later", "m"),
            ("same", "m"),
        ],
    )


def test_unpaired_reads_persist_across_restarts_and_late_files_update_pairs(
    spark, tmp_path, deliver
):
    job = partial(ingest.follow_mate_files, arrived_reads=f"{tmp_path}/arrived")

    def get_pairing_state():
        pairs_df = load_table(spark, READ_PAIRS, f"{tmp_path}/table")
        progress_df = summarize_pairing_progress(
            load_table(spark, READS, f"{tmp_path}/arrived"), pairs_df
        )
        return collect_rows(pairs_df, "sequence", "sequence_2"), collect_rows(
            progress_df, "n_waiting_1"
        )

    deliver(job, {"s_R1.fq": read("r/1", "A")})
    assert get_pairing_state() == ([], [(1,)])
    deliver(job, {"s_R2.fq": read("r/2", "C")})
    assert get_pairing_state() == ([("A", "C")], [(0,)])
    deliver(job, {"s_R1.fastq": read("r/1", "G")})
    assert get_pairing_state() == ([("G", "C")], [(1,)])


def test_region_files_append_to_feature_table(spark, tmp_path, deliver):
    for genome in ("g1", "g2"):
        paths = [f"d/{genome}/c.region1.gbk", "d/g/c.log"]
        files = dict.fromkeys(paths, "FEATURES\n     gene 1..9\n")
        deliver(ingest.follow_region_files, files, REGION_PATTERN)
    features_df = load_table(spark, INDEXED_FEATURES, f"{tmp_path}/table")
    assert_same_rows(
        features_df.select("genome_name", "feature_end"), [("g1", 9), ("g2", 9)]
    )


def test_late_log_rows_update_hourly_counts_without_overwriting_newer_status(
    spark, tmp_path
):
    schema = "run_id long, batch_id long, input_path string, started_at timestamp_ntz, exit_code int"
    hour = datetime(2025, 3, 1, 10)
    newer_run = (2, 1, "a.fa", hour.replace(minute=50), 0)
    much_later_run = (3, 2, "b.fa", datetime(2026, 1, 1), 1)
    older_run = (1, 1, "a.fa", hour, None)
    for rows, table in (
        ([newer_run, much_later_run], "first"),
        ([older_run, newer_run], "table"),
    ):
        spark.createDataFrame(rows, schema).write.mode("append").parquet(
            f"{tmp_path}/log"
        )
        for job in (monitors.monitor_outcomes, monitors.monitor_status):
            log_df = watch_table(spark, f"{tmp_path}/log", schema)
            job_dir = tmp_path / job.__name__
            run_until_idle(job(log_df, f"{job_dir}/checkpoint", f"{job_dir}/{table}"))
            assert "RocksDB" in (job_dir / "checkpoint/offsets/0").read_text()
            if table == "first":
                compact_table(spark, f"{job_dir}/first", f"{job_dir}/table")
    hourly_df = load_table(
        spark, monitors.HOURLY_OUTCOMES, f"{tmp_path}/monitor_outcomes/table"
    )
    assert_same_rows(
        hourly_df, [(hour, 2, 1, 0, 1), (datetime(2026, 1, 1), 1, 0, 1, 0)]
    )
    status_df = load_table(
        spark, monitors.GENOME_STATUS, f"{tmp_path}/monitor_status/table"
    )
    assert_same_rows(
        status_df.select("run_id", "status"), [(2, "succeeded"), (3, "failed")]
    )
