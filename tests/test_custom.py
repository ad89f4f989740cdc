"""Tests for custom Python formats and rules, and for conforming external tables. Inputs are synthetic."""

import pytest

from strandline.custom import UNPARSED, python_format, python_rule
from strandline.jobs.ingest import ingest_files, quarantine_malformed
from strandline.jobs.staging import check_large_files, ingest_large_files
from strandline.operators.validation import count_valid, filter_invalid, filter_valid
from strandline.sources.records import line_prefix_delimiter
from strandline.tables import CONTIGS, READS, TableTypeError, sequence_type
from tests.support import assert_same_rows, collect_rows, settings, write_files

CUSTOM_FORMAT_TEXT = "#a\nACG\n3\n#no length\nAC\n#b\nAC\ntwo\n#skip\nA\n1\n#c\nTT\n5\n"
EXPECTED_ROWS = [("a", "ACG", 3), ("c", "TT", 5)]


@pytest.fixture
def calls(tmp_path):
    """Return the path of a counter file to which the parser appends one byte per call."""
    return write_files(tmp_path, {"calls": ""}) / "calls"


@pytest.fixture
def card_format(calls):
    def parse(lines):
        with calls.open("a") as counter_file:
            counter_file.write(".")
        if lines[0] == "#skip":
            return None
        return {"seq_id": lines[0][1:], "sequence": lines[1], "length": int(lines[2])}

    return python_format(CONTIGS, line_prefix_delimiter("#"), parse)


def test_python_parser_is_called_once_per_record(
    spark, tmp_path, card_format, calls, caplog
):
    input_glob = f"{write_files(tmp_path / 'in', {'a.cards': CUSTOM_FORMAT_TEXT})}/*"
    ingested_df = ingest_files(spark, input_glob, f"{tmp_path}/out", card_format)
    assert_same_rows(ingested_df.select("seq_id", "sequence", "length"), EXPECTED_ROWS)
    assert calls.read_text() == "." * 5 and f"{UNPARSED}=3" in caplog.text
    malformed_df = quarantine_malformed(
        spark, input_glob, f"{tmp_path}/bad", card_format
    )
    assert_same_rows(malformed_df.select("record_id"), [(1,), (2,), (3,)])


def test_python_parser_reads_large_files_in_splits(spark, tmp_path, card_format):
    path = f"{write_files(tmp_path, {'a.cards': CUSTOM_FORMAT_TEXT * 20})}/a.cards"
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 300}):
        ingested_df = ingest_large_files(spark, path, f"{tmp_path}/staged", card_format)
        counts_df = check_large_files(spark, path, card_format)
    assert_same_rows(
        ingested_df.select("seq_id", "sequence", "length"), EXPECTED_ROWS * 20
    )
    assert collect_rows(counts_df, "n_malformed", "n_invalid", "n_valid") == [
        (60, 20, 20)
    ]


def test_python_rule_separates_valid_and_invalid_rows_and_never_receives_nulls(spark):
    palindrome_rule = python_rule(
        lambda seq, length: seq[:length] == seq[::-1], "sequence", "length"
    )
    palindrome_type = sequence_type(
        "palindromes", CONTIGS.schema, "ACGT", {"mirror": palindrome_rule}
    )
    rows = [
        ("c", "", seq, 3, record_id, "f")
        for record_id, seq in enumerate(["ACA", "ACG", None, "XAX"])
    ]
    df = spark.createDataFrame(rows, CONTIGS.schema)
    assert collect_rows(count_valid(df, palindrome_type)) == [(1, 3)]
    assert collect_rows(filter_valid(df, palindrome_type), "sequence") == [("ACA",)]
    reasons_df = filter_invalid(df, palindrome_type).select(
        palindrome_type.first_failure()
    )
    assert_same_rows(reasons_df, [("mirror",), ("null",), ("letters",)])


def test_conform_renames_reorders_and_casts_external_columns(spark):
    external_schema = (
        "file_path string, record_id int, seq_id string, desc string, sequence string, "
        "length int, quality_scores array<int>, lane int"
    )
    external_df = spark.createDataFrame(
        [("f", 0, "r", "d", "AC", 2, [30, None], 7)], external_schema
    )
    reads_df = READS.conform(external_df, {"desc": "description"})
    assert collect_rows(filter_valid(reads_df, READS)) == [
        ("r", "d", "AC", 2, [30, None], 0, "f")
    ]
    with pytest.raises(TableTypeError, match="also needs description"):
        READS.conform(external_df)
