"""Test approximate and non-deterministic queries against their guaranteed bounds."""

import itertools
import math
import statistics
from collections import Counter

import numpy as np
import pytest

from strandline.plans import annotation, clusters, genomes, reads, staging
from tests.brute_force.files import (
    parse_fasta_records,
    reassemble_files,
    list_genome_files,
    group_mates,
    reads_with_offset,
)
from tests.brute_force.regions import (
    distinct_qualifier_values,
    domain_sets,
    stored_features_by_file,
)
from tests.brute_force.sequences import (
    flat,
    folder_of,
    key_of,
    kmer_counts,
    known_scores,
    count_pairwise_overlaps,
    deduplicate_valid_rows,
)
from tests.brute_force.text import fastq_reads, group_by
from tests.support import Dataset, assert_same_rows, collect_rows


def reads_by_run(dataset):
    return group_by(
        deduplicate_valid_rows(Dataset(dataset).seq_reads),
        lambda read: folder_of(read.file_path),
    )


def assert_same_in_file_order(actual, expected):
    """Compare rows starting with (path, id), using the id only to order rows within each file."""
    actual, expected = (
        sorted(rows, key=lambda row: row[:2]) for rows in (actual, expected)
    )
    assert len({row[:2] for row in actual}) == len(actual)
    assert [(row[0], *row[2:]) for row in actual] == [
        (row[0], *row[2:]) for row in expected
    ]


def test_large_fastq_ingest_returns_all_reads_in_order(spark, dataset):
    files = reassemble_files(Dataset(dataset)).items()
    expected = [flat(read) for file in files for read in fastq_reads(*file)]
    assert_same_in_file_order(
        collect_rows(staging.fastq_big_files_ingest(spark, dataset)), expected
    )


def test_large_fasta_ingest_returns_all_contigs_in_order(spark, dataset):
    files = reassemble_files(Dataset(dataset), "fasta_blocks").items()
    expected = [
        (path, i, *record)
        for path, body in files
        for i, record in enumerate(parse_fasta_records(body))
    ]
    assert_same_in_file_order(
        collect_rows(staging.fasta_big_files_ingest(spark, dataset)), expected
    )


def test_large_fastq_ingest_detects_quality_offset_per_file(spark, dataset):
    files = reassemble_files(Dataset(dataset), "fastq_mate_blocks").items()
    parsed_reads = [read for file in files for read in reads_with_offset(*file)]
    expected = [
        (*flat(read)[:-1], read.offset, flat(read)[-1]) for read in parsed_reads
    ]
    actual_df = staging.fastq_big_files_offset_ingest(spark, dataset)
    assert_same_in_file_order(collect_rows(actual_df), expected)


def test_large_paired_ingest_pairs_mates_in_order(spark, dataset):
    mates, _ = group_mates(reassemble_files(Dataset(dataset), "fastq_mate_blocks"))
    expected = [
        (*key_of(read_1), *pair_key, i, *flat(read_1)[3:], *flat(read_2)[4:])
        for pair_key, mate_reads in mates.items()
        for i, (read_1, read_2) in enumerate(zip(*mate_reads), 1)
    ]
    actual = collect_rows(staging.fastq_big_files_paired_ingest(spark, dataset))
    assert_same_in_file_order(
        [(*row[3:5], *row[:3], *row[5:]) for row in actual], expected
    )


def test_each_genome_has_unique_output_path_and_one_result(spark, dataset):
    results = annotation.genome_batch_annotate(spark, dataset).collect()
    expected = [
        (
            file.file_path,
            any(prefix in f"\n{file.body}" for prefix in ("\n>", "\nLOCUS")),
        )
        for file, _, _ in list_genome_files(Dataset(dataset))
    ]
    assert_same_rows([(row.input_path, row.succeeded) for row in results], expected)
    assert len({row.output_path for row in results}) == len(results)


def test_subsample_is_uniform_over_valid_pairs(spark, dataset):
    valid_pairs = group_by(
        deduplicate_valid_rows(Dataset(dataset).read_pairs), lambda pair: pair.file_path
    )
    sampled = group_by(
        collect_rows(reads.read_pairs_subsample(spark, dataset)), lambda row: row[0]
    )
    assert set(sampled) == set(valid_pairs)
    in_lower_half = []
    for path, pairs in valid_pairs.items():
        rows = [
            (*key_of(pair), len(pairs), pair.sequence, pair.sequence_2)
            for pair in pairs
        ]
        assert (
            len(set(sampled[path]) & set(rows))
            == len(sampled[path])
            == min(25, len(pairs))
        )
        if len(pairs) >= 50:
            in_lower_half += [rows.index(row) < len(rows) / 2 for row in sampled[path]]
    n = len(in_lower_half)
    assert abs(sum(in_lower_half) - n / 2) <= n / 100 + 2 * math.sqrt(n)


def test_distinct_kmer_estimates_are_within_five_percent(spark, dataset):
    counts = {
        ("run", run): kmer_counts(rows) for run, rows in reads_by_run(dataset).items()
    }
    counts["total", ""] = kmer_counts(
        deduplicate_valid_rows(Dataset(dataset).seq_reads)
    )
    actual = collect_rows(reads.approx_distinct_kmers_by_run(spark, dataset))
    expected = [
        (*group, counter.total()) for group, counter in counts.items() if counter
    ]
    assert_same_rows([row[:3] for row in actual], expected)
    for grain, name, _, estimate in actual:
        assert estimate == pytest.approx(len(counts[grain, name]), rel=0.05, abs=3)


def test_approx_quantiles_are_within_rank_error_bound(spark, dataset):
    runs = {
        run: list(filter(known_scores, rows))
        for run, rows in reads_by_run(dataset).items()
    }
    actual = sorted(collect_rows(reads.approx_read_quantiles(spark, dataset)))
    percentiles = 5, 25, 50, 75, 95
    expected = [
        (run, p, len(rows)) for run, rows in runs.items() for p in percentiles if rows
    ]
    assert_same_rows([row[:3] for row in actual], expected)
    for run, percentile, n, *estimates in actual:
        lengths = [read.length for read in runs[run]]
        qualities = [
            sum(scores) / len(scores) for scores in map(known_scores, runs[run])
        ]
        for estimate, values in zip(estimates, (lengths, qualities)):
            ranks = [
                rank
                for rank, value in enumerate(sorted(values), 1)
                if value == estimate
            ]
            assert (
                min(abs(rank - percentile / 100 * n) for rank in ranks) <= 0.01 * n + 1
            )
    for prev, curr in itertools.pairwise(actual):
        assert prev[0] != curr[0] or (prev[3] <= curr[3] and prev[4] <= curr[4])


def test_overrepresented_kmers_include_frequent_and_exclude_rare(spark, dataset):
    counts = kmer_counts(deduplicate_valid_rows(Dataset(dataset).seq_reads))
    total = counts.total()
    actual = collect_rows(reads.approx_overrepresented_kmers(spark, dataset))
    assert {kmer for kmer, n in counts.items() if n * 5000 >= total} <= {
        row[0] for row in actual
    }
    for kmer, estimate, n_total in actual:
        assert n_total == total and counts[kmer] * 10_000 >= total
        assert abs(estimate - counts[kmer]) * 20_000 <= total


def test_assembly_similarity_finds_similar_pairs_within_tolerance(spark, dataset):
    assemblies = group_by(
        deduplicate_valid_rows(Dataset(dataset).contigs),
        lambda contig: contig.file_path,
    )
    kmer_sets = {
        path: set(kmer_counts(contigs)) for path, contigs in assemblies.items()
    }
    jaccard = {
        (a, b): n / len(kmer_sets[a] | kmer_sets[b])
        for (a, b), n in count_pairwise_overlaps(kmer_sets).items()
    }
    rows = collect_rows(genomes.approx_assembly_similarity(spark, dataset))
    estimates = {(a, b): estimate for a, b, estimate in rows}
    assert len(estimates) == len(rows)
    assert {pair for pair, similarity in jaccard.items() if similarity >= 0.4} <= set(
        estimates
    )
    for pair, estimate in estimates.items():
        assert jaccard[pair] >= 0.2 and estimate == pytest.approx(
            jaccard[pair], abs=0.1
        )


def to_indicator_matrix(sets):
    domains = sorted(set().union(*sets))
    return np.array(
        [[domain in domain_set for domain in domains] for domain_set in sets], float
    )


def squared_distances(points, centroids):
    return np.stack(
        [((points - centroid) ** 2).sum(axis=1) for centroid in centroids], axis=1
    )


def compute_centroids(points, labels):
    return [points[labels == label].mean(axis=0) for label in np.unique(labels)]


def converged_kmeans_cost(points, k, rng):
    centroids = points[rng.permutation(len(points))[:k]]
    for _ in range(30):
        distances = squared_distances(points, centroids)
        centroids = compute_centroids(points, distances.argmin(axis=1))
    return distances.min(axis=1).sum()


def test_family_centroid_cost_is_close_to_converged_kmeans(spark, dataset):
    features_by_file = stored_features_by_file(Dataset(dataset))
    domains_by_cluster = {
        name: domains
        for name, domains in domain_sets(features_by_file).items()
        if domains
    }
    actual = collect_rows(clusters.cluster_family_centroids(spark, dataset))
    assert sorted(row[0] for row in actual) == sorted(domains_by_cluster)
    if not actual:
        return
    names, families, reported_distances = map(np.array, zip(*actual))
    assert set(families) <= set(range(12))
    cluster_domains = [frozenset(domains_by_cluster[name]) for name in names]
    assert len(set(zip(cluster_domains, families))) == len(set(cluster_domains))

    points = to_indicator_matrix(cluster_domains)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    distances = squared_distances(points, compute_centroids(points, families))
    assigned_distances = distances[
        np.arange(len(points)), np.unique(families, return_inverse=True)[1]
    ]
    assert reported_distances == pytest.approx(assigned_distances, abs=1e-6)
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-9) >= 0.95
    baseline_cost = ((points - points.mean(axis=0)) ** 2).sum()
    rng = np.random.default_rng(0)
    median_cost = statistics.median(
        converged_kmeans_cost(points, 12, rng) for _ in range(7)
    )
    assert (
        baseline_cost - assigned_distances.sum()
        >= 0.7 * (baseline_cost - median_cost) - 1e-9
    )


def assert_matches_nearest_centroid(actual, examples):
    """Check predictions, given ``examples`` mapping each key to (label, is_held_out, vector)."""
    assert_same_rows(
        [row[:-1] for row in actual], [(*key, *e[:2]) for key, e in examples.items()]
    )
    train_examples = [e for e in examples.values() if e[0] is not None and not e[1]]
    train_by_label = group_by(train_examples, lambda e: e[0])
    centroids = {
        label: np.mean([e[2] for e in rows], axis=0)
        for label, rows in train_by_label.items()
    }
    for *key, _, _, predicted in actual:
        vector = examples[tuple(key)][2]
        distances = {
            label: ((vector - centroid) ** 2).sum()
            for label, centroid in centroids.items()
        }
        nearest = [
            label
            for label, d in distances.items()
            if d <= min(distances.values()) + 1e-9
        ]
        assert predicted in (nearest or [None])


def test_product_classifier_fits_only_training_clusters(spark, dataset):
    features_by_file = stored_features_by_file(Dataset(dataset))
    domains_by_cluster = domain_sets(features_by_file)
    examples = {}
    for (name, rows), vector in zip(
        features_by_file.items(), to_indicator_matrix(domains_by_cluster.values())
    ):
        products = distinct_qualifier_values(rows, "region", "product")
        if vector.any():
            label = products.pop() if len(products) == 1 else None
            examples["/".join(name),] = label, name[1].endswith(("0", "5")), vector
    actual = collect_rows(clusters.cluster_product_classifier(spark, dataset))
    assert_matches_nearest_centroid(actual, examples)


def test_taxon_classifier_fits_only_training_contigs(spark, dataset):
    tetramers = ["".join(bases) for bases in itertools.product("ACGT", repeat=4)]
    examples = {}
    for contig in deduplicate_valid_rows(Dataset(dataset).contigs):
        sequence = contig.sequence.upper()
        tetramer_counts = Counter(sequence[i : i + 4] for i in range(contig.length))
        counts = np.array([tetramer_counts[tetramer] for tetramer in tetramers])
        tags = [
            token
            for token in (contig.description or "").split(" ")
            if token.startswith("taxon=")
        ]
        label = (tags[0].removeprefix("taxon=") if tags else "") or None
        examples[key_of(contig)] = (
            label,
            contig.record_id % 5 == 0,
            counts / max(counts.sum(), 1),
        )
    actual = collect_rows(genomes.contig_taxon_classifier(spark, dataset))
    assert_matches_nearest_centroid(actual, examples)
