"""Test split-based, resumable ingestion of large files. All file contents are synthetic."""

import dataclasses
import gzip
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit

from strandline.jobs.delivery import clean_pairs
from strandline.jobs.ingest import pair_reads
from strandline.jobs.staging import (
    StagingConflict,
    check_large_files,
    ingest_large_files,
    ingest_large_pairs,
)
from strandline.operators.validation import filter_valid
from strandline.sources import filesystem, large_files
from strandline.sources.fasta import FASTA_CONTIGS
from strandline.sources.fastq import FASTQ, fastq_format
from strandline.sources.genbank import GENBANK_CONTIGS
from strandline.sources.records import split_records
from strandline.sources.stored import load_table
from strandline.tables import READ_PAIRS, READS
from tests.awkward_data import split_into_blocks, dna, make_fastq_text
from tests.brute_force.files import malformed_lines
from tests.brute_force.text import split_fastq_records
from tests.support import (
    assert_same_rows,
    make_file_table,
    collect_rows,
    settings,
    write_files,
)

BLOCKS_SCHEMA = "file_path string, block_no bigint, body string"


@pytest.fixture
def paths(tmp_path):
    files = {
        "a.fq": "@a\nAC\n+\n@I\n" * 3,
        "b.fq": "",
        "c.fq": "@c\nAX\n+\nII\n@",
        "d.fq": "@d\nA\n+\nI",
    }
    return [str(write_files(tmp_path / "in", files) / name) for name in files]


@pytest.mark.parametrize("split_bytes", [61, 500, 1 << 20])
def test_records_are_independent_of_split_boundaries(spark, tmp_path, split_bytes):
    rng = random.Random(split_bytes)
    endings = ["", "\n@", "\r\n@", "\n@r\nA\n+\nI\r", "\n@r\nA\n+\n@"]
    files = {
        f"[{i}] x.fq": make_fastq_text(rng, 30) + ending
        for i, ending in enumerate(endings)
    }
    write_files(tmp_path, files)
    conf = {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.files.maxPartitionNum": 7,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 9,
    }
    source = large_files.FileList(spark, [str(tmp_path / name) for name in files])
    with settings(spark, conf):
        sorted_records = sorted(
            collect_rows(source.records(FASTQ), "file_path", "record_id", "lines")
        )
        quarantined = collect_rows(source.malformed(FASTQ))
    expected = [
        (f"file:{tmp_path}/{name}", lines)
        for name, text in files.items()
        for lines in filter(None, split_fastq_records(text))
    ]
    assert [(path, lines) for path, _, lines in sorted_records] == expected
    text_by_path = {f"file:{tmp_path}/{name}": text for name, text in files.items()}
    assert_same_rows(quarantined, malformed_lines(text_by_path))


@pytest.mark.parametrize("blocks_per_segment", [1, 7, 40])
@pytest.mark.parametrize(
    "record_format",
    [FASTQ, fastq_format(literal_split=True), FASTA_CONTIGS],
    ids=["fastq", "literal", "fasta"],
)
def test_records_are_independent_of_block_boundaries(
    spark, monkeypatch, record_format, blocks_per_segment
):
    monkeypatch.setattr(large_files.BlockTable, "section_span", 3)
    monkeypatch.setattr("strandline.sources.records._USUAL_EDGE_BYTES", 45)
    rng = random.Random(blocks_per_segment)
    noise = "".join(rng.choices(["@", "+", "A", ">", "\n", "\n", "\r\n"], k=9000))
    files = {
        "records": make_fastq_text(rng, 150),
        "noise": noise,
        "line": ">" + dna(rng, 900),
    }
    blocks = [
        block for file in files.items() for block in split_into_blocks(rng, *file, 9)
    ]
    source = large_files.BlockTable(
        spark.createDataFrame(blocks * 2, BLOCKS_SCHEMA), blocks_per_segment
    )
    whole_file_df = split_records(make_file_table(spark, files), record_format)
    actual, expected = (
        sorted(collect_rows(df))
        for df in (source.records(record_format), whole_file_df)
    )
    assert [row[2:] for row in actual] == [row[2:] for row in expected]


@pytest.mark.parametrize(
    "record",
    ["@r\nACGT\n+\n", "@a\n@b\n+\n", "@r\r\nA\r\n", "> \n\nA\n", "@ \nAC\n+\n"],
)
def test_row_size_is_bounded_for_fully_malformed_file(spark, record):
    text = f"{record * 1500}\n\n" + f"@next\n{record * 1500}" * 2
    blocks_df = spark.createDataFrame(
        split_into_blocks(random.Random(1), "bad.fq", text, 40), BLOCKS_SCHEMA
    )
    source = large_files.BlockTable(blocks_df, blocks_per_segment=20)
    assert (
        source._whole_records(FASTQ.delimiter).agg(F.max(length("body"))).first()[0]
        <= 800
    )
    assert_same_rows(source.malformed(FASTQ), malformed_lines({"bad.fq": text}))


@pytest.mark.parametrize(
    "record_format", [fastq_format(literal_split=True), GENBANK_CONTIGS]
)
def test_other_formats_report_line_numbers_of_malformed_records(spark, record_format):
    text = record_format.delimiter.text.join(["", *["x\n\ny"] * 50])
    blocks_df = spark.createDataFrame(
        split_into_blocks(random.Random(2), "f", text, 20), BLOCKS_SCHEMA
    )
    malformed_df = large_files.BlockTable(blocks_df, 4).malformed(record_format)
    assert sorted(collect_rows(malformed_df, "line_no")) == [
        (2 + 3 * i,) for i in range(50)
    ]


@pytest.mark.parametrize("split_bytes", [1500, 4096])
def test_direct_and_staged_ingest_pair_duplicate_ids_in_file_order(
    spark, tmp_path, split_bytes
):
    text = "".join(f"@same\n{i}\n+\nI\n" for i in range(1000))
    files = dict.fromkeys(["s_R1.fq", "s_R2.fq", "other.fq"], text)
    paths = [str(write_files(tmp_path, files) / name) for name in files]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        direct = ingest_large_pairs(spark, paths, f"{tmp_path}/direct")
        staged = pair_reads(
            ingest_large_files(spark, paths, f"{tmp_path}/reads"), f"{tmp_path}/two"
        )
    for tables in (direct, staged):
        pairs_df = tables.pairs.select("sequence", "sequence_2")
        assert_same_rows(pairs_df, [(str(i),) * 2 for i in range(1000)])


def test_clean_pairs_writes_typed_tables(spark, tmp_path):
    def to_fastq(*sequences):
        return "".join(
            f"@{i}\n{seq}\n+\n{'I' * len(seq)}\n" for i, seq in enumerate(sequences)
        )

    valid_seq = "ACGTTGCA" * 5
    files = {
        "s_R1.fq": to_fastq(
            valid_seq, valid_seq, valid_seq + "GGGG", "A", "X", valid_seq
        )
        + "@cut"
    }
    files["s_R2.fq"] = to_fastq(
        valid_seq + "GGGGT", valid_seq + "GGGGT", "C", "C", valid_seq
    )
    paths = [str(write_files(tmp_path, files) / name) for name in files]
    result = clean_pairs(spark, paths, f"{tmp_path}/out", adapter="GGGG")
    assert collect_rows(result.account.drop("sample_path")) == [
        (1, 1, 1, 1, 1, 1, 80, 3200)
    ]
    clean_df = filter_valid(
        load_table(spark, READ_PAIRS, f"{tmp_path}/out/clean"), READ_PAIRS
    )
    assert collect_rows(clean_df, "seq_id", "sequence", "sequence_2") == [
        ("0", valid_seq, valid_seq)
    ]
    assert collect_rows(filter_valid(result.singles, READS), "seq_id", "sequence") == [
        ("2", valid_seq)
    ]
    assert collect_rows(result.invalid, "sequence") == [("X",)]
    assert collect_rows(result.orphans, "seq_id") == [("5",)]
    assert collect_rows(result.malformed, "excerpt") == [("cut",)]
    with pytest.raises(FileExistsError):
        clean_pairs(spark, paths, f"{tmp_path}/out", adapter="GGGG")


def test_missing_file_or_directory_input_fails_before_writing(spark, tmp_path, paths):
    for bad_path, error in [
        ("missing.fq", FileNotFoundError),
        ("in", IsADirectoryError),
    ]:
        with pytest.raises(error):
            ingest_large_files(
                spark, [*paths, f"{tmp_path}/{bad_path}"], f"{tmp_path}/staged"
            )
    assert not (tmp_path / "staged").exists()


def test_gzip_file_loads_with_unsplittable_warning(spark, tmp_path, caplog):
    (tmp_path / "a.fq.gz").write_bytes(gzip.compress(b"@a\nAC\n+\n@I\n" * 50))
    assert (
        ingest_large_files(spark, f"{tmp_path}/a.fq.gz", f"{tmp_path}/staged").count()
        == 50
    )
    assert "a.fq.gz cannot be read in splits" in caplog.text


def test_ingest_is_idempotent_and_rejects_different_paths(spark, tmp_path, paths):
    staging_dir = tmp_path / "staged"
    initial_rows = collect_rows(ingest_large_files(spark, paths * 2, str(staging_dir)))
    staged_paths = set(staging_dir.rglob("*"))
    equivalent_uris = [f"file://{path}" for path in reversed(paths)]
    assert_same_rows(
        ingest_large_files(spark, equivalent_uris, str(staging_dir)), initial_rows
    )
    with pytest.raises(StagingConflict):
        ingest_large_files(spark, paths[1:], str(staging_dir))
    assert len(initial_rows) == 5 and set(staging_dir.rglob("*")) == staged_paths


def test_restart_parses_only_pending_files_without_duplicates(
    spark, tmp_path, paths, monkeypatch
):
    staging_dir = f"{tmp_path}/staged"
    original_publish = filesystem.publish

    def fail_at_second_batch(session, temp_dir, path):
        if path.endswith("batch=1"):
            raise ConnectionError("stopped between writing and publishing")
        original_publish(session, temp_dir, path)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(filesystem, "publish", fail_at_second_batch)
        ingest_large_files(spark, paths, staging_dir, files_per_batch=2)

    def parse_and_tag(lines):
        return {**FASTQ.parse(lines), "description": lit("second run")}

    tagged_format = dataclasses.replace(FASTQ, parse=parse_and_tag)
    reads_df = ingest_large_files(spark, paths, staging_dir, tagged_format)
    expected = [("a", "")] * 3 + [("c", "second run"), ("d", "second run")]
    assert_same_rows(reads_df.select("seq_id", "description"), expected)


def test_ingest_stops_after_max_files(spark, tmp_path, paths):
    reads_df = ingest_large_files(
        spark, paths, f"{tmp_path}/staged", files_per_batch=2, max_files=3
    )
    assert set(collect_rows(reads_df, "seq_id")) == {("a",), ("c",)}


def test_check_large_files_validates_without_staging(spark, paths):
    counts = [row[1:] for row in sorted(collect_rows(check_large_files(spark, paths)))]
    assert counts == [(0, 0, 3, 6), (0, 0, 0, 0), (1, 1, 0, 0), (0, 0, 1, 1)]


def test_single_low_score_in_last_split_determines_file_quality_offset(spark, tmp_path):
    high_score_text = "@r\nA\n+\nh\n" * 300
    files = {
        "legacy.fq": high_score_text + "@cut\nA\n+\n! \n",
        "standard.fq": high_score_text + "@r\nA\n+\n?\n",
    }
    paths = [str(write_files(tmp_path, files) / name) for name in files]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 900}):
        reads_df = ingest_large_files(
            spark, paths, f"{tmp_path}/staged", fastq_format("detect")
        )
    counts_df = reads_df.groupBy("quality_scores").count()
    assert_same_rows(counts_df, [([40], 300), ([71], 300), ([30], 1)])
