"""Test region jobs on disk and round trips through every export format. Inputs are synthetic."""

import random

import pytest
from pyspark.sql.functions import map_entries, sort_array

from strandline.jobs import exports, regions
from strandline.jobs.ingest import ingest_fasta, ingest_files
from strandline.sources.archives import REGION_MARKER
from strandline.sources.dataset import read_table
from strandline.sources.fasta import FASTA_PROTEINS
from strandline.sources.genbank import extract_cds_nucleotides, extract_features
from strandline.sources.stored import load_table
from strandline.sources.tsv import write_tsv
from strandline.tables import FEATURES, INDEXED_FEATURES, RECORD_KEY
from tests.awkward_data import EDGE_CASE_TEXTS, make_genbank_text
from tests.support import (
    assert_same_rows,
    make_file_table,
    collect_rows,
    settings,
    write_files,
)

GENBANK_RECORD = """LOCUS       c1
FEATURES             Location/Qualifiers
     CDS             complement(join(1..3,
                     7..9))
                     /note="a ""b""
                     /c"
                     /note="d"
                     /translation="MK
                     V"
                     /pseudo
     gene            unknown
     misc_feature    4^5
ORIGIN
        1 atgcccaaat
//
"""


def test_genbank_record_parses_to_typed_feature_rows(spark, tmp_path, caplog):
    names = ["d/g/c.region001.gbk", "d/g/c.gbk", "d/c.region001.gbk"]
    input_dir = write_files(tmp_path / "in", dict.fromkeys(names, GENBANK_RECORD))
    regions.extract_features(spark, str(input_dir), f"{tmp_path}/out", partitions=2)
    qualifiers = {"note": ['a "b" /c', "d"], "translation": ["MKV"], "pseudo": [""]}
    stored_df = load_table(spark, INDEXED_FEATURES, f"{tmp_path}/out/temp/parsed_rows")
    assert sorted(collect_rows(stored_df)) == [
        ("d", "g", "c.region001.gbk", "CDS", qualifiers, 0, 9, 0),
        ("d", "g", "c.region001.gbk", "misc_feature", {}, 4, 4, 2),
    ]
    assert "dropped features: location_without_number=1" in caplog.text
    with pytest.raises(FileExistsError):
        regions.extract_features(spark, str(input_dir), f"{tmp_path}/out")


def test_upsert_replaces_features_of_updated_files(spark, tmp_path):
    initial_files = dict.fromkeys(
        ["d/g/a.region1.gbk", "d/g/b.region1.gbk"], GENBANK_RECORD
    )
    regions.extract_features(
        spark, make_file_table(spark, initial_files), f"{tmp_path}/out"
    )
    updates_df = make_file_table(
        spark, {"d/g/a.region1.gbk": "FEATURES\n     gene 1..2\n"}
    )
    features_df = regions.upsert_features(
        spark, updates_df, f"{tmp_path}/out/{regions.FEATURE_FOLDER}"
    )
    counts_df = features_df.groupBy("file_name").count()
    assert_same_rows(counts_df, [("a.region1.gbk", 1), ("b.region1.gbk", 2)])


def test_cds_extraction_respects_strand_and_joined_locations(spark):
    assert collect_rows(
        extract_cds_nucleotides(make_file_table(spark, {"d/g/f": GENBANK_RECORD})),
        "nucleotides",
    ) == [("TTTCAT",)]


def test_long_qualifiers_and_sequences_are_not_truncated(spark):
    value = '\n                     ""x'.join(["x"] * 30_000)
    origin = "        1 acgt\n" * 50_000
    text = f'FEATURES\n     CDS 1..200000\n  /note="{value}"\nORIGIN\n{origin}//\n'
    files_df = make_file_table(spark, {"d/g/f": text})
    expected_note = ' "x'.join(["x"] * 30_000)
    assert extract_features(files_df).first().feature_qualifiers == {
        "note": [expected_note]
    }
    assert extract_cds_nucleotides(files_df).first().nucleotides == "ACGT" * 50_000


def test_packed_and_unpacked_regions_yield_same_features(spark, tmp_path):
    rng = random.Random(5)
    files = {
        f"d/g {i}/c.region001.gbk": make_genbank_text(rng) + "\n" for i in range(4)
    }
    input_dir = str(write_files(tmp_path / "in", files | {"d/g/c.region002.gbk": ""}))
    assert (
        regions.pack_regions(spark, input_dir, f"{tmp_path}/parts", n_parts=2).count()
        == 5
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 1500}):
        packed_df = regions.extract_features(
            spark, f"{tmp_path}/parts", f"{tmp_path}/a", packed=True
        )
    assert_same_rows(
        packed_df, regions.extract_features(spark, input_dir, f"{tmp_path}/b")
    )


def test_genbank_export_round_trips_features(spark, sample_dataset, tmp_path):
    features_df = read_table(spark, sample_dataset, "region_features")
    exports.export_genbank(features_df, f"{tmp_path}/parts")
    parsed_df = regions.extract_features(
        spark, f"{tmp_path}/parts", f"{tmp_path}/out", packed=True
    )

    def normalize(df):
        entries = sort_array(map_entries("feature_qualifiers"))
        return FEATURES.project(df).withColumn("feature_qualifiers", entries)

    assert_same_rows(normalize(parsed_df), normalize(features_df))


def test_genbank_export_reports_marker_collision_and_accepts_custom_marker(
    spark, tmp_path
):
    rows = [
        ("d", "g", name, "gene", {"note": [name]}, 0, 9)
        for name in ("plain", REGION_MARKER)
    ]
    features_df = spark.createDataFrame(rows, FEATURES.schema)
    parts_dir = f"{tmp_path}/parts"
    with pytest.raises(ValueError, match=f"d/g/{REGION_MARKER}: holds_marker"):
        exports.export_genbank(features_df, parts_dir)
    assert (
        exports.export_genbank(features_df, parts_dir, marker="<<<next>>>").count() == 2
    )
    parsed_df = regions.extract_features(
        spark, parts_dir, f"{tmp_path}/t", packed=True, marker="<<<next>>>"
    )
    assert_same_rows(FEATURES.project(parsed_df), rows)


def test_fastq_export_round_trips_reads(spark, awkward_dataset, tmp_path, caplog):
    reads_df = read_table(spark, awkward_dataset, "seq_reads")
    exported_df = exports.export_fastq(reads_df, f"{tmp_path}/fastq")
    loaded_df = ingest_files(spark, f"{tmp_path}/fastq/part-*", f"{tmp_path}/reads")
    expected_df = (
        reads_df.distinct().join(exported_df, list(RECORD_KEY), "left_semi").fillna("")
    )
    assert_same_rows(loaded_df.drop(*RECORD_KEY), expected_df.drop(*RECORD_KEY))
    assert "skipped reads: empty_sequence=" in caplog.text


def test_fasta_export_round_trips_valid_proteins(spark, awkward_dataset, tmp_path):
    features_df = read_table(spark, awkward_dataset, "region_features")
    proteins = exports.export_translations(features_df, f"{tmp_path}/out")
    loaded_df = ingest_files(
        spark, f"{tmp_path}/out/fasta/part-*", f"{tmp_path}/t", FASTA_PROTEINS
    )
    assert not proteins.invalid.isEmpty()
    assert_same_rows(
        loaded_df.select("description", "sequence"),
        proteins.valid.select("file_path", "sequence"),
    )


def test_fasta_ingest_routes_files_by_extension(spark, tmp_path):
    write_files(
        tmp_path / "in",
        {"a.fa": "x\n>c d\nAC\nGT\n", "b.faa": ">p\nMK", "c.txt": ">n\nA"},
    )
    contigs_df, proteins_df = ingest_fasta(spark, f"{tmp_path}/in/*", f"{tmp_path}/out")
    assert collect_rows(contigs_df, "seq_id", "description", "sequence") == [
        ("c", "d", "ACGT")
    ]
    assert collect_rows(proteins_df, "seq_id", "sequence") == [("p", "MK")]


def test_tsv_round_trips_arbitrary_text_in_chunks_with_one_line_per_row(
    spark, tmp_path
):
    rng = random.Random(7)
    noise = ["".join(rng.choices('\\\\\t\n\r\0 "#Nnt0﻿', k=i % 7)) for i in range(300)]
    rows = [
        (text, i, text)
        for i, text in enumerate([None, "first", *EDGE_CASE_TEXTS, *noise])
    ]
    df = spark.createDataFrame(rows, "first string, number bigint, last string")
    assert_same_rows(write_tsv(df, f"{tmp_path}/out", rows_per_file=40), rows)
    chunks = [
        file.read_bytes().splitlines() for file in (tmp_path / "out").glob("*.tsv")
    ]
    assert all(
        lines[0] == b"first\tnumber\tlast" and len(lines) <= 41 for lines in chunks
    )
    assert sum(len(lines) - 1 for lines in chunks) == len(rows)
