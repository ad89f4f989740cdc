"""Tests for skewed, high-fanout and long-chain inputs, and invariance to tuning constants."""

import itertools
import random
import tracemalloc
from collections import Counter
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql.functions import (
    col,
    count,
    explode,
    spark_partition_id,
    when,
    xxhash64,
)

from strandline.functions import windows
from strandline.operators import (
    components,
    kmers,
    pairing,
    placements,
    read_matching,
    similarity,
    skew,
)
from strandline.operators.assemblies import composition
from strandline.operators.correction import correct_reads
from strandline.operators.sieve import apply_bloom_filter
from strandline.operators.synteny import synteny_blocks
from strandline.operators.unitigs import assemble_unitigs
from strandline.plans.catalog import all_queries
from strandline.tables import CONTIGS, READS
from tests.awkward_data import dna, mutate_sequence
from tests.brute_force import assembly, regions, sequences
from tests.brute_force.text import reverse_complement
from tests.support import (
    Dataset,
    assert_same_rows,
    make_file_table,
    collect_rows,
    settings,
    run_with_stage_metrics,
)

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


@pytest.fixture
def low_thresholds(monkeypatch):
    monkeypatch.setattr(kmers, "KMERS_PER_PORTION", 100)
    monkeypatch.setattr(kmers, "TILE_LENGTH", 64)
    monkeypatch.setattr(windows, "_LETTERS_PER_STEP", 500)
    monkeypatch.setattr(skew, "ROWS_PER_BLOCK", 4)
    monkeypatch.setattr(similarity, "CROWD", 4)
    monkeypatch.setattr(read_matching, "CROWD", 2)
    monkeypatch.setattr(placements, "_ANCHOR_TILE", 64)


def run_with_shuffle_metrics(spark, job):
    """Run ``job`` and return its result, shuffle records written and shuffle bytes written."""
    result, stages = run_with_stage_metrics(spark, job)
    shuffle_records = sum(stage.shuffleWriteRecords() for stage in stages)
    assert shuffle_records
    return result, shuffle_records, sum(stage.shuffleWriteBytes() for stage in stages)


@pytest.fixture(scope="module")
def sequenced(spark):
    """Simulate 600 noisy 100-base reads from both strands of a mutated copy of a single contig."""
    rng = random.Random(8)
    genome = dna(rng, 12_000)
    strain = mutate_sequence(rng, genome, 0.005, "ACGT")
    strands = rng.choices([strain, reverse_complement(strain)], k=600)
    seqs = [
        strand[(start := rng.randrange(11_900)) : start + 100] for strand in strands
    ]
    return make_sequence_tables(
        spark, [mutate_sequence(rng, seq, 0.005, "ACGTN") for seq in seqs], [genome]
    )


def make_sequence_tables(spark, read_seqs, contig_seqs):
    """Return reads and contigs DataFrames, plus their collected rows for brute-force checks."""
    read_rows = [
        ("r", "", seq, len(seq), [30] * len(seq), i, "reads")
        for i, seq in enumerate(read_seqs)
    ]
    contig_rows = [
        ("c", "", seq, len(seq), i, "contigs") for i, seq in enumerate(contig_seqs)
    ]
    dfs = (
        spark.createDataFrame(read_rows, READS.schema),
        spark.createDataFrame(contig_rows, CONTIGS.schema),
    )
    return *dfs, SimpleNamespace(seq_reads=dfs[0].collect(), contigs=dfs[1].collect())


@pytest.mark.parametrize(
    "brute_force",
    [
        sequences.read_kmer_spectrum,
        sequences.read_quality_by_position,
        sequences.read_contig_assignment,
        sequences.contig_read_depth,
        sequences.read_clusters,
        sequences.protein_families,
        regions.cluster_families,
        regions.cluster_similar_pairs,
        regions.approx_nearest_known_clusters,
        regions.domain_cooccurrence,
        regions.protocluster_genes,
        regions.cds_domain_architecture,
    ],
)
def test_results_do_not_depend_on_thresholds(
    spark, awkward_dataset, low_thresholds, brute_force
):
    actual = all_queries()[brute_force.__name__](spark, awkward_dataset)
    assert_same_rows(actual, brute_force(Dataset(awkward_dataset)))


@pytest.mark.parametrize("threshold", [0.3, 0.7, 1.0])
def test_token_pair_signatures_find_all_similar_pairs(spark, monkeypatch, threshold):
    monkeypatch.setattr(similarity, "CROWD", 8)
    rng = random.Random(2)
    sets = list(
        {frozenset(rng.sample(range(14), rng.randint(1, 10))) for _ in range(200)}
    )
    tokens_df = spark.createDataFrame(
        list(enumerate(map(list, sets))), "content_id bigint, tokens array<bigint>"
    )
    expected = [
        (a, b)
        for a, b in itertools.combinations(range(len(sets)), 2)
        if 10 * len(sets[a] & sets[b]) >= round(10 * threshold) * len(sets[a] | sets[b])
    ]
    actual = collect_rows(
        similarity.find_similar_pairs(tokens_df, threshold, by_pairs=True),
        "id_a",
        "id_b",
    )
    assert_same_rows(map(sorted, actual), expected)
    labels = dict(
        collect_rows(similarity.similarity_groups(tokens_df, threshold, by_pairs=True))
    )
    ids = range(len(sets))
    groups = sequences.group_by(ids, lambda node: labels.get(node, node)).values()
    assert sorted(groups) == sorted(sequences.connected_components(ids, expected))


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half the rows have key 0 and the rest have rare or null keys."""
    key = when(col("id") % 2 == 0, 0).when(col("id") > 200, col("id") % 499 + 1)
    return spark.range(6000).select("id", key.alias("key"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = spark.range(400).select(
        (col("id") % 300).alias("key"), col("id").alias("value")
    )
    with settings(spark, NO_BROADCAST_CONF):
        salted_df = skew.salted_join(skewed, lookup_df, ["key"], how)
    assert_same_rows(salted_df, skewed.join(lookup_df, "key", how))


def test_many_to_many_join_spreads_hot_key_across_partitions(spark, skewed):
    right_df = spark.range(30).select(
        (col("id") % 3).alias("key"), col("id").alias("value")
    )
    joined_df = skew.many_to_many_join(skewed, right_df, ["key"])
    assert_same_rows(joined_df, skewed.join(right_df, "key"))
    partitions = {
        partition
        for key, partition in collect_rows(
            joined_df.select("key", spark_partition_id())
        )
        if not key
    }
    assert len(partitions) > 1


def test_group_aggregates_spread_hot_key_across_partitions(spark, skewed):
    with settings(spark, NO_BROADCAST_CONF):
        totals_df = skew.with_group_aggregates(skewed, ["key"], count("*").alias("n"))
        rows = collect_rows(totals_df.select("key", "n", spark_partition_id()))
    hot_rows = [(n, partition) for key, n, partition in rows if key == 0]
    assert len(hot_rows) == 3000 and set(hot_rows) == {
        (3000, partition) for partition in range(4)
    }


def test_row_numbers_are_consecutive_across_range_partitions(spark, skewed):
    with settings(spark, NO_BROADCAST_CONF):
        actual = collect_rows(
            skew.with_row_number(skewed.dropna(), ["key"], ["id"], "n"),
            "key",
            "id",
            "n",
        )
    for _, group in itertools.groupby(sorted(actual), lambda row: row[0]):
        row_numbers = [row[2] for row in group]
        assert row_numbers == list(range(1, len(row_numbers) + 1))


def test_mates_with_skewed_id_pair_in_order_across_partitions(spark):
    rows = [
        ("same" if i % 3 else f"r{i}/{mate}", "", str(i), 1, [30], i, f"s_R{mate}.fq")
        for mate, n_reads in ((1, 302), (2, 300))
        for i in range(n_reads)
    ]
    with settings(spark, NO_BROADCAST_CONF):
        matches_df = pairing.match_mates(spark.createDataFrame(rows, READS.schema))
        actual = collect_rows(
            matches_df.select("sequence", "sequence_2", "seq_id", spark_partition_id())
        )
    expected = [(str(i), str(i) if i < 300 else None) for i in range(302)]
    assert_same_rows([row[:2] for row in actual], expected)
    assert len({partition for *_, seq_id, partition in actual if seq_id == "same"}) == 4


def test_mate_pairing_sorts_only_duplicate_ids(spark, written):
    rows = [
        (f"r{max(i, 2)}", "", "A", 1, [30], i, f"s_R{mate}.fq")
        for mate in (1, 2)
        for i in range(500)
    ]
    matches_df = pairing.match_mates(spark.createDataFrame(rows, READS.schema))
    assert matches_df.where("is_pair").count() == 500
    assert max(table.n_rows for table in written) == 6


def test_top_n_per_group_above_window_group_limit_threshold(spark, skewed):
    with settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": 1}):
        top_rows = collect_rows(
            skew.top_n_per_group(skewed, ["key"], ["id"], 3).where("key = 0"),
            "id",
            "rank",
        )
    assert sorted(top_rows) == [(0, 1), (2, 2), (4, 3)]


def test_connected_components_handles_long_chains_hubs_and_loops(spark):
    rng = random.Random(11)
    nodes = rng.sample(range(-(2**40), 2**40), 1500)
    edges = [
        *itertools.pairwise(sorted(nodes[:700])),
        *((nodes[700], n) for n in nodes[700:1100]),
    ]
    edges += [tuple(rng.choices(nodes[1100:], k=2)) for _ in range(200)]
    rng.shuffle(edges)
    labels = dict(
        collect_rows(components.connected_components(spark.createDataFrame(edges)))
    )
    actual = sequences.group_by(
        sorted(nodes), lambda node: labels.get(node, node)
    ).values()
    assert sorted(actual) == sorted(sequences.connected_components(nodes, edges))
    assert all(labels.get(node, node) == group[0] for group in actual for node in group)


@pytest.mark.parametrize("k", [1, 4, 21, 31])
def test_kmers_span_tiles_but_not_rows_or_ambiguous_bases(spark, low_thresholds, k):
    rng = random.Random(k)
    seqs = [
        dna(rng, length, "ACGTacgt" * 9 + "N")
        for length in (0, k - 1, k, 63 + k, 64 + k, 500)
    ]
    seqs += ["AC" * 100, "AT" * 20, "N" * 70]
    df = spark.createDataFrame(
        list(enumerate([*seqs, None])), "id int, sequence string"
    )
    expected = [
        (i, kmer) for i, seq in enumerate(seqs) for kmer in sequences.kmers(seq, k)
    ]
    decoded_kmer = kmers.decode_kmer(col("kmer"), k)
    kmers_df = kmers.extract_kmer_runs(df, k).select(
        "id", "minimizer", explode("kmers").alias("kmer")
    )
    actual = collect_rows(kmers_df.select("id", decoded_kmer, "minimizer"))
    assert_same_rows([row[:2] for row in actual], set(expected))
    assert len({row[1:] for row in actual}) == len({row[1] for row in actual})
    multiplicities = Counter(kmer for _, kmer in expected).values()
    assert_same_rows(kmers.compute_spectrum(df, k), Counter(multiplicities).items())


def test_bloom_filter_splits_rows_without_false_negatives(spark):
    df, key = spark.range(20_000), xxhash64("id")
    known_keys_df = spark.range(0, 20_000, 100).select(key)
    matched, unmatched = (
        collect_rows(apply_bloom_filter(df, key, known_keys_df, how))
        for how in ("left_semi", "left_anti")
    )
    assert {(i,) for i in range(0, 20_000, 100)} <= set(matched) and len(matched) < 210
    assert sorted(matched + unmatched) == collect_rows(df)


def test_near_duplicate_contigs_are_not_scored_individually(spark, written):
    rng = random.Random(3)
    genome = dna(rng, 600)
    strains = [
        mutate_sequence(rng, genome, 0.002, "ACGT") + dna(rng, 5) for _ in range(400)
    ]
    seqs = [
        rng.choice(strains)[(start := rng.randrange(540)) : start + 60]
        for _ in range(2000)
    ]
    reads_df, contigs_df, data = make_sequence_tables(spark, seqs, strains)
    actual = read_matching.assign_to_contigs(reads_df, contigs_df)
    assert_same_rows(actual, sequences.read_contig_assignment(data))
    assert sum(table.n_rows for table in written) < len(seqs) * len(strains) / 8


def test_homopolymer_candidates_are_not_collected_into_one_row(spark, written):
    seqs = ["A" * (40 + i) + "C" * (i % 9) for i in range(30)] + ["A" * 4500]
    reads_df, contigs_df, data = make_sequence_tables(
        spark, seqs, ["A" * 5000, "A" * 60 + "CCC"]
    )
    assert_same_rows(
        placements.contig_depth(reads_df, contigs_df), sequences.contig_read_depth(data)
    )
    plans = [
        table.rows._jdf.queryExecution().analyzed().toString() for table in written
    ]
    assert not any("collect_" in plan for plan in plans)


@pytest.mark.parametrize("k", [5, 31])
def test_unitig_assembly_handles_long_paths_cycles_and_branches(spark, k):
    rng = random.Random(k)
    seqs = [dna(rng, 4000 if k == 31 else 150)] * 2 + [
        dna(rng, 40) * 3,
        "AC" * 40,
        "A" * 50,
    ]
    reads_df, _, data = make_sequence_tables(spark, seqs, [])
    assert_same_rows(
        assemble_unitigs(reads_df, k), assembly.read_unitig_assembly(data, k)
    )


def test_synteny_blocks_handle_repetitive_gene_orders(spark):
    rng = random.Random(5)

    def make_feature_table():
        lines = ["FEATURES"]
        for start in rng.sample(range(1, 200, 10), 14):
            location = rng.choice(["{}", "complement({})"]).format(
                f"{start}..{start + 8}"
            )
            lines += [
                f"     CDS {location}",
                f"     domain {start}..{start + rng.choice([8] * 7 + [9])}",
            ]
            lines += [
                f'  /domain_id="{name}"'
                for name in rng.choice(["a", "a", "b", "ab", "ba"])
            ]
        return "\n".join([*lines, "//\n"])

    files_df = make_file_table(
        spark,
        {
            f"d/g/{i}.region1.gbk": make_feature_table() + make_feature_table()
            for i in range(5)
        },
    )
    expected = list(
        regions.cluster_synteny_blocks(SimpleNamespace(region_files=files_df.collect()))
    )
    assert len(expected) > 100
    assert_same_rows(synteny_blocks(files_df), expected)


def test_unitig_assembly_shuffles_fewer_records_than_kmers(spark, sequenced):
    reads_df, _, data = sequenced
    actual, shuffle_records, _ = run_with_shuffle_metrics(
        spark, lambda: assemble_unitigs(reads_df)
    )
    assert_same_rows(actual, assembly.read_unitig_assembly(data))
    assert shuffle_records < 600 * 70


@pytest.mark.parametrize("k", [3, 15, 31])
def test_unitigs_do_not_depend_on_binning(spark, low_thresholds, k):
    rng = random.Random(k)
    hairpin_arm, repeat = dna(rng, 40), dna(rng, 45)
    seqs = [dna(rng, period) * (80 // period + 2) for period in (1, 2, 3, 5, 7, 11, 50)]
    seqs += [
        hairpin_arm + reverse_complement(hairpin_arm),
        *[dna(rng, 9) + repeat for _ in range(20)] * 2,
    ]
    reads_df, _, data = make_sequence_tables(spark, seqs, [])
    assert_same_rows(
        assemble_unitigs(reads_df, k), assembly.read_unitig_assembly(data, k)
    )


def test_read_assignment_shuffles_fewer_bytes_than_encoded_kmers(spark, sequenced):
    reads_df, contigs_df, data = sequenced
    with settings(spark, NO_BROADCAST_CONF):
        actual, _, shuffle_bytes = run_with_shuffle_metrics(
            spark, lambda: read_matching.assign_to_contigs(reads_df, contigs_df)
        )
    assert_same_rows(actual, sequences.read_contig_assignment(data))
    assert shuffle_bytes < 8 * (600 * 70 + 12_000)


def test_read_correction_shuffles_fewer_than_two_records_per_window(spark, sequenced):
    reads_df, _, data = sequenced
    columns = ["file_path", "record_id", "sequence", "n_suspect", "n_corrected"]
    with settings(spark, NO_BROADCAST_CONF):
        actual, shuffle_records, _ = run_with_shuffle_metrics(
            spark, lambda: correct_reads(reads_df).select(*columns)
        )
    assert_same_rows(actual, assembly.read_error_correct(data))
    assert sum(row[-1] for row in actual) > 100
    assert shuffle_records < 2 * 600 * 80


def test_read_clustering_shuffles_fewer_records_than_kmers(spark, sequenced):
    reads_df, _, data = sequenced
    actual, shuffle_records, _ = run_with_shuffle_metrics(
        spark, lambda: read_matching.cluster_reads(reads_df)
    )
    assert_same_rows(actual, sequences.read_clusters(data))
    assert shuffle_records < 600 * 70 / 2


def test_variant_calling_shuffles_fewer_records_than_covered_positions(spark):
    rng = random.Random(9)
    genome = dna(rng, 30_000)
    strain = mutate_sequence(rng, genome, 0.003, "ACGTN")
    seqs = [strain[start : start + 1500] for start in range(0, len(strain), 1500)]
    seqs = [*seqs, *seqs, *map(reverse_complement, seqs)]
    reads_df, contigs_df, data = make_sequence_tables(spark, seqs, [genome])
    actual, shuffle_records, _ = run_with_shuffle_metrics(
        spark, lambda: placements.call_variants(reads_df, contigs_df)
    )
    assert_same_rows(actual, assembly.contig_variant_calls(data))
    assert len(actual) > 20 and shuffle_records < len(genome)


def test_composition_memory_is_bounded_for_many_and_long_contigs():
    short_contig = dna(random.Random(10), 900)
    batch = pa.array([*[short_contig] * 10_000, "", "ACGT" * 1_000_000 + "ACG"])
    n_profiles = 0
    tracemalloc.start()
    try:
        for profiles in composition.func(iter([batch])):
            n_profiles += len(profiles)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert n_profiles == len(batch) and peak_bytes < 20_000_000
    kmer_counts = Counter(short_contig[start : start + 4] for start in range(897))
    long_contig_profile = dict.fromkeys(["ACGT", "CGTA", "GTAC", "TACG"], 0.25)
    expected = [
        {kmer: n / 897 for kmer, n in kmer_counts.items()},
        {},
        long_contig_profile,
    ]
    assert list(map(dict, profiles[-3:].to_pylist())) == expected
