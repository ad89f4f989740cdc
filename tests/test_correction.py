"""Tests for read correction: intermediate table sizes and edge-case rows."""

import random
from types import SimpleNamespace

import numpy as np
import pytest

from strandline.operators.correction import correct_reads
from strandline.operators.kmer_bins import pack_kmer_lists
from strandline.tables import READS
from tests.awkward_data import dna
from tests.brute_force.assembly import read_error_correct
from tests.support import assert_same_rows, collect_rows

COLUMNS = ("file_path", "record_id", "sequence", "n_suspect", "n_corrected")

# The genome and all reads, including the corrupted ones, are synthetic.
GENOME = dna(random.Random(4), 4000)
CLEAN_READS = [GENOME[start : start + 100] for start in range(0, 4000, 100)] * 3
CORRUPTED_READS = [seq[:50] + "N" + seq[51:] for seq in CLEAN_READS[:5]]


def read_rows(sequences):
    with_lengths = ((seq, len(seq or "")) for seq in sequences)
    return [
        ("r", "", seq, length, [30] * length, record_id, "f")
        for record_id, (seq, length) in enumerate(with_lengths)
    ]


def run_correction(spark, rows):
    reads_df = spark.createDataFrame(rows, READS.schema)
    actual = collect_rows(correct_reads(reads_df), *COLUMNS)
    assert_same_rows(
        actual, read_error_correct(SimpleNamespace(seq_reads=reads_df.collect()))
    )
    return actual


def test_intermediate_tables_have_no_row_per_kmer_or_clean_read(spark, written):
    result_rows = run_correction(spark, read_rows(CLEAN_READS + CORRUPTED_READS))
    assert sum(row[-1] for row in result_rows) == len(CORRUPTED_READS)
    _, n_trusted_rows, n_suspect_rows, *remaining_counts = (
        table.n_rows for table in written
    )
    assert n_trusted_rows < 40 * 80 / 10
    assert n_suspect_rows == len(CORRUPTED_READS)
    assert remaining_counts == [len(result_rows)]


@pytest.mark.parametrize(
    "texts",
    [
        [],
        CLEAN_READS[:2],
        CLEAN_READS[:1] * 3,
        [None, "", "ACGT", "N" * 30, CORRUPTED_READS[0].lower(), *CLEAN_READS[::40]],
    ],
    ids=["no reads", "nothing trusted", "nothing suspect", "odd reads"],
)
def test_handles_duplicate_and_edge_case_rows(spark, texts):
    run_correction(spark, read_rows(texts) * 2)


def test_packed_lists_are_bounded_and_contain_each_kmer_once_in_its_bin():
    kmers = np.arange(1000)
    bins = np.where(kmers % 10, 7, kmers % 3).astype(np.int32)
    rows = pack_kmer_lists(kmers, bins).to_pylist()
    assert max(len(row["kmers"]) for row in rows) == 32
    kmer_bin_pairs = [(kmer, row["bin"]) for row in rows for kmer in row["kmers"]]
    assert sorted(kmer_bin_pairs) == list(zip(kmers, bins))
    assert not len(pack_kmer_lists(kmers[:0], bins[:0]))
