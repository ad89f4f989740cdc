"""Matching of reads to contigs and to one another by shared k-mers.

All operators use only the valid rows of their input tables, deduplicated by record key, and are
case-insensitive.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    array_size,
    col,
    collect_list,
    count,
    explode,
    sort_array,
    struct,
    transform,
    upper,
    xxhash64,
    zeroifnull,
)

from strandline.functions.buffers import (
    concat_in_chunks,
    find_in_sorted,
    indices_within_groups,
    find_run_offsets,
)
from strandline.functions.windows import opposite
from strandline.operators.components import connected_components, with_component
from strandline.operators.copies import ContentGroups, group_by_content
from strandline.operators.kmer_bins import Batches, unpack_runs
from strandline.operators.kmers import (
    extract_binned_runs,
    split_into_kmer_tiles,
    plan_bins,
)
from strandline.operators.layout import fan_out
from strandline.operators.skew import (
    many_to_many_join,
    salted_join,
    with_group_aggregates,
)
from strandline.operators.validation import select_valid_records
from strandline.tables import CONTIGS, READS, RECORD_KEY
from strandline.workspace import materialize, assign_unique_ids, stores_result

CROWD = 64

_SCORE_COLUMNS = ["read", "contig", "n_best", "n_shared"]
_SHARED_KMERS_SCHEMA = pa.schema(
    dict.fromkeys(_SCORE_COLUMNS, pa.int64()) | {"kmers": pa.list_(pa.int64())}
)


def _index_reads(reads: DataFrame) -> DataFrame:
    return assign_unique_ids(
        fan_out(select_valid_records(reads, READS, "sequence"), *RECORD_KEY), "read"
    )


@stores_result
def assign_to_contigs(reads: DataFrame, contigs: DataFrame, k: int = 31) -> DataFrame:
    """Assign each read to the contig that shares the most distinct k-mers with it.

    Ties go to the contig with the smallest record key. ``n_shared`` is the best score and
    ``n_best`` is the number of contigs with that score. Identical contigs are scored once, and
    frequent k-mers (those that may occur in more than ``CROWD`` contigs) are never expanded into
    individual read-contig pairs.
    """
    reads = _index_reads(reads)
    distinct_contigs = (
        select_valid_records(contigs, CONTIGS, upper("sequence").alias("sequence"))
        .groupBy("sequence")
        .agg(F.min(struct(*RECORD_KEY)).alias("first"), count("*").alias("n_best"))
    )
    # IDs increase with the record key, so ties can be broken by the smallest ID.
    contigs = assign_unique_ids(distinct_contigs.orderBy("first"), "contig")
    best_scores = _select_best_scores(
        _score_matches(
            materialize(_find_shared_kmers(reads, contigs, k), "shared-kmers")
        ),
        "read",
    )
    assignments = best_scores.join(contigs.select("contig", "first"), "contig")
    return reads.join(assignments, "read", "left").select(
        *RECORD_KEY,
        col("first.file_path").alias("contig_path"),
        col("first.record_id").alias("contig_record_id"),
        zeroifnull("n_shared").alias("n_shared"),
        zeroifnull("n_best").alias("n_best"),
    )


def _select_best_scores(scores: DataFrame, key: str) -> DataFrame:
    """Return each key's highest ``n_shared``, with the smallest tied ``contig`` and tie count."""
    ties = scores.groupBy(key, "n_shared").agg(
        F.min("contig").alias("contig"), F.sum("n_best").alias("n_best")
    )
    top_scores = ties.groupBy(key).agg(
        F.max(struct("n_shared", "contig", "n_best")).alias("top")
    )
    return top_scores.select(key, "top.*")


def _intersection_size(ours: str, theirs: str) -> Column:
    return array_size(array_intersect(ours, theirs)).cast("bigint")


def _find_shared_kmers(reads: DataFrame, contigs: DataFrame, k: int) -> DataFrame:
    """Find the k-mers shared by reads and contigs within each bin.

    A row with both ``read`` and ``contig`` set counts their shared rare k-mers in ``n_shared``. A
    row with only one of them set lists its frequent ``kmers`` that also occur in the other table.
    """
    bins = plan_bins(reads.select("sequence").union(contigs.select("sequence")), k)
    max_rare_count = CROWD

    def build_batch(**columns: np.ndarray | pa.Array) -> pa.RecordBatch:
        n_rows = len(next(iter(columns.values())))
        nulls = {
            field.name: pa.nulls(n_rows, field.type) for field in _SHARED_KMERS_SCHEMA
        }
        return pa.record_batch(nulls | columns, schema=_SHARED_KMERS_SCHEMA)

    def group_kmers_by_row(
        rows: np.ndarray, kmers: np.ndarray
    ) -> tuple[np.ndarray, pa.Array]:
        order = np.argsort(rows)
        offsets = find_run_offsets(rows[order])
        return rows[order[offsets[:-1]]], pa.ListArray.from_arrays(
            offsets, kmers[order]
        )

    def extract_canonical_kmers(
        runs: pa.RecordBatch, id_col: str
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the canonical k-mers and, for each, the first row with its ``id_col`` value."""
        rows, _, kmers = unpack_runs(runs, k)
        _, first_rows, inverse = np.unique(
            runs[id_col].to_numpy(), return_index=True, return_inverse=True
        )
        return np.minimum(kmers, opposite(kmers, k)), first_rows[inverse][rows]

    def match_bin(
        contig_batch: pa.RecordBatch, read_batches: Batches
    ) -> Iterator[pa.RecordBatch]:
        def take_contig_columns(rows: np.ndarray) -> dict[str, pa.Array]:
            return {
                name: contig_batch[name].take(rows) for name in ("contig", "n_best")
            }

        kmers, source_rows = extract_canonical_kmers(contig_batch, "contig")
        unique_kmers, kmer_ids = np.unique(kmers, return_inverse=True)
        pairs = np.sort(kmer_ids << 32 | source_rows)
        kmer_ids, postings = np.divmod(pairs[find_run_offsets(pairs)[:-1]], 1 << 32)
        offsets = find_run_offsets(kmer_ids)
        contig_counts = np.diff(offsets)
        is_frequent_hit = np.zeros(len(unique_kmers), bool)
        for runs in read_batches:
            kmers, source_rows = extract_canonical_kmers(runs, "read")
            found, hit_ids = find_in_sorted(kmers, unique_kmers)
            is_rare = contig_counts[hit_ids] <= max_rare_count
            source_rows = source_rows[found]
            sizes = contig_counts[hit_ids[is_rare]]
            matched_rows = postings[
                np.repeat(offsets[hit_ids[is_rare]], sizes)
                + indices_within_groups(sizes)
            ]
            pairs, counts = np.unique(
                np.repeat(source_rows[is_rare], sizes) << 32 | matched_rows,
                return_counts=True,
            )
            read_rows, contig_rows = np.divmod(pairs, 1 << 32)
            yield build_batch(
                read=runs["read"].take(read_rows),
                n_shared=counts,
                **take_contig_columns(contig_rows),
            )
            read_rows, frequent_kmers = group_kmers_by_row(
                source_rows[~is_rare], unique_kmers[hit_ids[~is_rare]]
            )
            yield build_batch(read=runs["read"].take(read_rows), kmers=frequent_kmers)
            is_frequent_hit[hit_ids[~is_rare]] = True
        contig_rows, frequent_kmers = group_kmers_by_row(
            postings[is_frequent_hit[kmer_ids]],
            unique_kmers[kmer_ids[is_frequent_hit[kmer_ids]]],
        )
        yield build_batch(kmers=frequent_kmers, **take_contig_columns(contig_rows))

    contig_runs = extract_binned_runs(
        fan_out(split_into_kmer_tiles(contigs.drop("first"), k)), bins
    )
    read_runs = extract_binned_runs(
        reads.select("read", "sequence"), bins, once_each=True
    )
    schema = "read bigint, contig bigint, n_best bigint, n_shared bigint, kmers array<bigint>"
    return bins.look_up(
        contig_runs.drop("position"), read_runs.drop("position"), match_bin, schema
    )


def _score_matches(shared_kmers: DataFrame) -> DataFrame:
    """Score read-contig matches; only each read's highest scores are guaranteed to be complete."""
    frequent_kmers = materialize(shared_kmers.dropna(subset="kmers"), "crowded-kmers")
    read_kmers, contig_kmers = (
        frequent_kmers.dropna(subset=side_cols).select(
            explode("kmers").alias("kmer"), *side_cols
        )
        for side_cols in (["read"], ["contig", "n_best"])
    )
    profiles = _build_kmer_profiles(read_kmers)
    read_to_profile = profiles.members.select("read", "content_id")

    rare_scores = (
        shared_kmers.dropna(subset="n_shared")
        .repartition("read")
        .groupBy("read", "contig", "n_best")
        .agg(F.sum("n_shared").alias("n_shared"))
    )
    rare_scores = materialize(
        rare_scores.join(read_to_profile, "read", "left"), "rare-scores"
    )
    join_keys = ["content_id", "contig"]
    candidates = salted_join(
        rare_scores.select(*join_keys).dropna().distinct(),
        profiles.distinct,
        join_keys[:1],
    )
    candidates = candidates.select(*join_keys, explode("profile").alias("kmer"))
    frequent_matches = salted_join(
        candidates, contig_kmers, ["kmer", "contig"], "left_semi"
    )
    frequent_counts = materialize(
        frequent_matches.groupBy(*join_keys).count(), "bonus-scores"
    )
    total_scores = salted_join(rare_scores, frequent_counts, join_keys, "left")
    total_scores = total_scores.withColumn(
        "n_shared", col("n_shared") + zeroifnull("count")
    )
    # A contig that shares only frequent k-mers can rank first only if it is a best match for the
    # whole profile. If one of those best matches also shares a rare k-mer, it outscores them all,
    # so no contig is counted twice.
    profile_scores = materialize(
        _find_best_profile_matches(profiles.distinct, contig_kmers), "profile-scores"
    )
    return total_scores.drop("count").unionByName(
        salted_join(read_to_profile, profile_scores, join_keys[:1])
    )


def _build_kmer_profiles(read_kmers: DataFrame) -> ContentGroups:
    """Group reads by their set of frequent k-mers (e.g. an adapter's) to score each set once."""
    profile = sort_array(collect_list("kmer")).alias("profile")
    return group_by_content(read_kmers.groupBy("read").agg(profile), "profile")


def _find_best_profile_matches(
    profiles: DataFrame, contig_kmers: DataFrame
) -> DataFrame:
    """Find each profile's best score without scoring near-duplicate contigs individually.

    Profiles with the same minimum hash form a *locus*, a region about two reads long. Contigs that
    contain the same k-mers of a locus tie for all of its profiles, so each such variant is scored
    once, represented by its smallest contig ID and its contig count.
    """
    locus = array_min(transform("profile", lambda kmer: xxhash64(kmer))).alias("locus")
    with_locus = profiles.select("content_id", "profile", locus)
    locus_kmers = with_locus.select(
        "locus", explode("profile").alias("kmer")
    ).distinct()
    variants = (
        many_to_many_join(contig_kmers, materialize(locus_kmers, "loci"), ["kmer"])
        .groupBy("locus", "contig", "n_best")
        .agg(sort_array(collect_list("kmer")).alias("held"))
        .groupBy("locus", "held")
        .agg(F.min("contig").alias("contig"), F.sum("n_best").alias("n_best"))
    )
    candidates = many_to_many_join(
        with_locus, materialize(variants, "locus-variants"), ["locus"]
    )
    return _select_best_scores(
        candidates.withColumn("n_shared", _intersection_size("profile", "held")),
        "content_id",
    )


@stores_result
def cluster_reads(reads: DataFrame, k: int = 31, max_holders: int = 50) -> DataFrame:
    """Cluster reads into connected components by shared k-mers.

    K-mers that occur in more than ``max_holders`` reads, such as adapter k-mers, are ignored. Each
    cluster is identified by its smallest record key. Each k-mer links its reads to a single
    representative rather than pairwise.
    """
    reads = _index_reads(reads)
    labels = connected_components(_build_read_edges(reads, k, max_holders))
    labelled_reads = with_component(reads.drop("sequence"), "read", labels)
    first_key = F.min(struct(*RECORD_KEY)).alias("first")
    group_size = count("*").alias("group_size")
    return with_group_aggregates(
        labelled_reads, ["component"], first_key, group_size
    ).select(
        *RECORD_KEY,
        col("first.file_path").alias("group_path"),
        col("first.record_id").alias("group_record_id"),
        "group_size",
    )


def _build_read_edges(reads: DataFrame, k: int, max_holders: int) -> DataFrame:
    """Build edges between reads that share a k-mer occurring in at most ``max_holders`` reads.

    Tasks retain at most ``max_holders + 1`` reads per k-mer, which is enough to detect that it is
    too frequent. Adjacent k-mers shared by two reads are deduplicated to one edge per bin.
    """
    sequences = reads.select("read", "sequence")
    bins = plan_bins(sequences, k)

    def extract_postings(runs: pa.RecordBatch) -> np.ndarray:
        rows, _, kmers = unpack_runs(runs, k)
        return np.stack(
            (np.minimum(kmers, opposite(kmers, k)), runs["read"].to_numpy()[rows])
        )

    def generate_edges(batches: Batches) -> Iterator[pa.RecordBatch]:
        postings = np.empty((2, 0), np.int64)
        for chunk in concat_in_chunks(map(extract_postings, batches), bins.size):
            postings = np.hstack((postings, chunk))
            order = np.argsort(postings[0])
            postings = postings[
                :,
                order[
                    indices_within_groups(np.diff(find_run_offsets(postings[0, order])))
                    <= max_holders
                ],
            ]
        sizes = np.diff(find_run_offsets(postings[0]))
        is_linking = (sizes > 1) & (sizes <= max_holders)
        read_ids, read_indices = np.unique(
            postings[1, np.repeat(is_linking, sizes)], return_inverse=True
        )
        sizes = sizes[is_linking]
        min_indices = np.repeat(
            np.minimum.reduceat(read_indices, np.cumsum(sizes) - sizes), sizes
        )
        pairs = np.sort((read_indices << 32 | min_indices)[read_indices != min_indices])
        src, dst = np.divmod(pairs[find_run_offsets(pairs)[:-1]], 1 << 32)
        yield pa.record_batch({"a": read_ids[src], "b": read_ids[dst]})

    runs = extract_binned_runs(sequences, bins, once_each=True).drop("position")
    return bins.apply(runs, generate_edges, "a bigint, b bigint")
