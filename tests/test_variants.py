"""Tests for variant calling: table scans, materialized intermediates and edge-case rows."""

import random
from types import SimpleNamespace

import pytest

from strandline.operators.placements import call_variants
from strandline.tables import CONTIGS, READS
from tests.awkward_data import dna, mutate_sequence
from tests.brute_force.assembly import contig_variant_calls
from tests.brute_force.text import reverse_complement
from tests.support import assert_same_rows, settings, run_with_stage_metrics

# The genome, its strain and all reads, including the malformed ones, are synthetic test data.
GENOME = dna(random.Random(6), 20_000)
STRAIN = mutate_sequence(random.Random(7), GENOME, 0.01, "ACGT")
SHORT_READS = [STRAIN[start : start + 100] for start in range(0, 3000, 25)]
LONG_READS = [STRAIN[16_000:17_000], reverse_complement(STRAIN[15_000:])] * 2


def run_variant_calling(spark, reads, contigs, n_times=1):
    def make_records(seqs):
        return [(i, seq, len(seq or "")) for i, seq in enumerate(seqs)] * n_times

    def make_quality_scores(record_id, length):
        return [None if (record_id + pos) % 41 == 0 else 30 for pos in range(length)]

    reads = [
        ("r", "", seq, length, make_quality_scores(i, length), i, "f")
        for i, seq, length in make_records(reads)
    ]
    contigs = [
        ("c", "", seq, length, i, "g") for i, seq, length in make_records(contigs)
    ]
    reads = spark.createDataFrame(reads, READS.schema)
    contigs = spark.createDataFrame(contigs, CONTIGS.schema)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        variants, stages = run_with_stage_metrics(
            spark, lambda: call_variants(reads, contigs)
        )
    data = SimpleNamespace(seq_reads=reads.collect(), contigs=contigs.collect())
    assert_same_rows(variants, contig_variant_calls(data))
    return variants, stages


def test_avoids_redundant_table_scans(spark, written):
    variants, stages = run_variant_calling(spark, SHORT_READS + LONG_READS, [GENOME])
    assert len(variants) > 20

    def count_scans(*columns):
        n_rows = next(
            table.n_rows for table in written if {*columns} <= {*table.rows.columns}
        )
        return sum(stage.inputRecords() == n_rows for stage in stages)

    # Not counted here: the seeds are also scanned with the contig anchors to detect hot keys.
    assert count_scans("anchor", "offset") == 2
    assert count_scans("sequence", "poor") <= 3
    assert not any("piece" in table.rows.columns for table in written)
    placements_df = next(
        table.rows for table in written if "differences" in table.rows.columns
    )
    assert "Union" not in placements_df._jdf.queryExecution().optimizedPlan().toString()


def test_handles_duplicate_and_edge_case_rows(spark):
    edge_cases = [
        None,
        "",
        "N" * 60,
        "ACGT",
        STRAIN[-70:] + "ACGT",
        "ACGT" + STRAIN[:70],
    ]
    reads = [
        *edge_cases,
        *SHORT_READS,
        *map(str.lower, SHORT_READS[:30]),
        *SHORT_READS[:10],
    ]
    variants, _ = run_variant_calling(
        spark, reads, [None, "", GENOME, GENOME[:1000].lower()], n_times=2
    )
    assert {record_id for _, record_id, *_ in variants} == {2, 3}


@pytest.mark.parametrize(
    ("reads", "contigs"), [([], [GENOME[:100]]), (SHORT_READS[:4], [])]
)
def test_empty_input_returns_no_variants(spark, reads, contigs):
    assert run_variant_calling(spark, reads, contigs)[0] == []
