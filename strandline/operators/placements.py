"""Ungapped alignment of reads to contigs: exact for depth, with mismatches for variant calling.

Both use only valid records, deduplicated by record key, and are case-insensitive. Identical reads
are aligned once. Each candidate alignment is one narrow row, found through a seed shared by the
read and the contig; its bases are sliced from the streamed contig and are never collected.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    array_union,
    arrow_udf,
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    left,
    lit,
    map_from_arrays,
    map_from_entries,
    sha2,
    size,
    split,
    struct,
    substr,
    transform,
    try_divide,
    try_element_at,
    unhex,
    upper,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, IntegerType

from strandline.functions.buffers import flatten_strings
from strandline.functions.columns import bind, indices_where
from strandline.functions.letters import cut, reverse_complement
from strandline.functions.windows import MAX_K
from strandline.operators.copies import group_by_content, split_by_key_uniqueness
from strandline.operators.intervals import count_covered_bases
from strandline.operators.kmers import extract_kmer_anchors, split_into_tiles
from strandline.operators.layout import fan_out
from strandline.operators.sieve import apply_bloom_filter
from strandline.operators.skew import many_to_many_join, salted_join
from strandline.operators.validation import select_valid_records
from strandline.tables import CONTIGS, READS, RECORD_KEY
from strandline.workspace import (
    materialize,
    materialize_with_metrics,
    assign_unique_ids,
    release,
    stores_result,
)

_ANCHOR_TILE = 1 << 14
_STEPS_PER_OVERLAP = 4
_POSITIONS_PER_BLOCK = 1 << 10
_SITE_KEY = ["contig", "base_position"]


@stores_result
def contig_depth(
    reads: DataFrame, contigs: DataFrame, min_length: int = 31
) -> DataFrame:
    """Compute each contig's coverage from exact, full-length read alignments on either strand.

    Reads that contain N or are shorter than ``min_length`` are skipped. Wherever a contig matches a
    read prefix, a segment of that read's length is hashed and looked up among the distinct reads,
    so reads that share a prefix are never compared individually.
    """
    sequence = upper("sequence")
    k = min(min_length, MAX_K)
    both_strands = array_distinct(array(sequence, reverse_complement(sequence)))
    distinct_reads = (
        select_valid_records(reads, READS, "sequence")
        .where((F.length(sequence) >= min_length) & ~sequence.contains("N"))
        .select(explode(both_strands).alias("piece"))
        .withColumns({"size": F.length("piece"), "sequence": left("piece", lit(k))})
        .groupBy(_segment_digest(), "size", "sequence")
        .agg(count("*").alias("n_reads"))
    )
    distinct_reads = materialize(distinct_reads, "read-patterns")
    contigs = _index_contigs(contigs)
    seeds = distinct_reads.select("size", "sequence", lit(0).alias("offset"))
    segments, _ = _extract_segments_at_seeds(seeds, contigs, k)
    segments = segments.select("contig", "start", "end", _segment_digest())
    candidates = apply_bloom_filter(
        segments, xxhash64("digest"), distinct_reads.select(xxhash64("digest"))
    )
    alignments = salted_join(
        materialize(candidates, "pieces"), distinct_reads.drop("sequence"), ["digest"]
    )
    alignments = materialize(alignments.drop("digest"), "placements")
    totals = alignments.groupBy("contig").agg(
        F.sum("n_reads").alias("n_placements"),
        F.sum(col("n_reads") * col("size")).alias("placed_bases"),
    )
    return (
        contigs.join(totals, "contig", "left")
        .join(
            count_covered_bases(alignments, ["contig"], ("start", "end")),
            "contig",
            "left",
        )
        .withColumn("mean_depth", try_divide("placed_bases", "length"))
        .select(*RECORD_KEY, "n_placements", "covered_bases", "mean_depth")
        .fillna(0)
    )


@stores_result
def call_variants(
    reads: DataFrame,
    contigs: DataFrame,
    min_length: int = 50,
    mismatch_percent: int = 3,
    min_score: int = 20,
    min_count: int = 3,
    min_share: float = 0.2,
) -> DataFrame:
    """Call single-nucleotide variants from all read alignments on both strands.

    An alignment may have up to ``mismatch_percent`` percent mismatches; N is always a mismatch.
    ``depth`` counts aligned bases with a quality score of at least ``min_score``. An alternate
    allele is reported if it accounts for at least ``min_count`` of those bases and ``min_share`` of
    the depth. Positions are 0-based.
    """
    contigs = _index_contigs(contigs)
    distinct_reads = _aggregate_distinct_reads(reads, min_length, min_score)
    # Pigeonhole principle: with one more seed than allowed mismatches, some seed matches exactly.
    read_lengths = range(min_length, min_length + 100 * MAX_K)
    k = min(
        MAX_K,
        *(length // (length * mismatch_percent // 100 + 1) for length in read_lengths)
    )
    max_mismatches = floor(F.length("sequence") * mismatch_percent / 100).cast("int")
    offsets = explode(F.sequence(lit(0), max_mismatches * k, lit(k)))
    is_reverse = col("is_turned")
    forward = col("sequence")
    oriented_sequence = explode(
        array(when(is_reverse, reverse_complement(forward)).otherwise(forward))
    )
    stranded_reads = distinct_reads.withColumn("is_turned", explode(lit([False, True])))
    seeds = (
        stranded_reads.withColumn("sequence", oriented_sequence)
        .withColumn("offset", offsets)
        .select(
            "content_id",
            "is_turned",
            "offset",
            F.length("sequence").alias("size"),
            substr("sequence", col("offset") + 1, lit(k)).alias("sequence"),
        )
    )
    segments, candidates = _extract_segments_at_seeds(seeds, contigs, k)
    alignments = (
        salted_join(segments, distinct_reads, ["content_id"], probe=candidates)
        .withColumn("sequence", oriented_sequence)
        .withColumn("mismatches", explode(array(_find_mismatches("sequence", "piece"))))
        .where(size("mismatches") <= max_mismatches)
    )
    alignments = materialize(_to_contig_differences(alignments), "placements")
    alt_alleles = materialize(
        _find_alt_alleles(alignments, max(min_count, 1)), "alternatives"
    )

    numerator, denominator = (
        Fraction(min_share).limit_denominator(10**6).as_integer_ratio()
    )
    calls = alt_alleles.join(_compute_site_depths(alignments, alt_alleles), _SITE_KEY)
    calls = calls.where(col("alt_count") * denominator >= col("depth") * numerator)
    keyed_calls = salted_join(
        materialize(calls, "calls"), contigs.drop("sequence"), ["contig"]
    )
    return keyed_calls.select(
        *RECORD_KEY, "base_position", "ref_base", "alt_base", "alt_count", "depth"
    )


def _index_contigs(contigs: DataFrame) -> DataFrame:
    upper_sequence = upper("sequence").alias("sequence")
    return assign_unique_ids(
        select_valid_records(contigs, CONTIGS, "length", upper_sequence), "contig"
    )


def _segment_digest() -> Column:
    return unhex(sha2("piece", 256)).alias("digest")


def _extract_segments_at_seeds(
    seeds: DataFrame, contigs: DataFrame, k: int
) -> tuple[DataFrame, DataFrame]:
    """Extract the ``contig`` segment (``piece``) from ``start`` to ``end`` at candidate seed hits.

    A seed is a ``sequence`` of k bases at an ``offset`` in a read of length ``size``. Any other
    columns identify the read and are passed through. Also returns the materialized candidate
    coordinates, which are cheaper to scan when only those columns are needed.
    """
    passthrough_cols = seeds.drop("sequence", "offset", "size").columns
    contig_sequences = contigs.select("contig", "sequence")
    position = col("position")
    seed_anchors = extract_kmer_anchors(seeds, k).withColumn(
        "offset", col("offset") + position
    )
    seed_anchors = seed_anchors.drop("position")
    seed_anchors = seed_anchors if passthrough_cols else seed_anchors.distinct()

    # Tile separately per order of magnitude of read length, so one long read does not inflate all tiles.
    magnitude = greatest(F.length(F.hex("size")), lit(2))
    overlap = F.pow(16, magnitude).cast("bigint").alias("overlap")
    # Overlaps are powers of two, so a single bitmask records which ones occur.
    seed_anchors, overlap_mask = materialize_with_metrics(
        seed_anchors, "seeds", bit_or(overlap)
    )
    overlaps = [
        1 << bit for bit in range(overlap_mask.bit_length()) if overlap_mask >> bit & 1
    ] or [1]

    contig_anchors = extract_kmer_anchors(
        fan_out(
            split_into_tiles(contig_sequences, _ANCHOR_TILE, k - 1),
            "contig",
            "tile_start",
        ),
        k,
    )
    contig_anchors = apply_bloom_filter(
        contig_anchors, xxhash64("anchor"), seed_anchors.select(xxhash64("anchor"))
    )
    contig_anchors = materialize(
        contig_anchors.withColumn("position", col("tile_start") + position), "anchors"
    )

    step = _STEPS_PER_OVERLAP * col("overlap")
    start = position - col("offset")
    tile_lookup_position = greatest(col("end") - col("overlap") - 1, lit(0))
    candidates = (
        many_to_many_join(contig_anchors, seed_anchors, ["anchor"])
        .where(start >= 0)
        .withColumns({"start": start, "end": start + col("size")})
        .select(*passthrough_cols, "contig", overlap, "start", "end")
        .distinct()
        .withColumn("tile_start", tile_lookup_position - tile_lookup_position % step)
    )
    candidates = materialize(candidates, "candidates")
    release(seed_anchors, contig_anchors)

    contigs_by_overlap = contig_sequences.withColumn(
        "overlap", explode(lit(overlaps).cast("array<bigint>"))
    )
    all_tiles = split_into_tiles(contigs_by_overlap, step, col("overlap"))
    all_tiles = all_tiles.withColumn("sequence", col("sequence").cast("binary"))
    joined = salted_join(candidates, all_tiles, ["contig", "overlap", "tile_start"])
    start_in_tile, end_in_tile = (
        col(name) - col("tile_start") for name in ("start", "end")
    )
    segment = cut(col("sequence"), start_in_tile, end_in_tile - start_in_tile).alias(
        "piece"
    )
    in_bounds = joined.where(end_in_tile <= F.length("sequence"))
    return (
        in_bounds.select(*passthrough_cols, "contig", "start", "end", segment),
        candidates,
    )


def _aggregate_distinct_reads(
    reads: DataFrame, min_length: int, min_score: int
) -> DataFrame:
    """Deduplicate reads, adding ``n_copies`` and per-offset low-quality or N counts (``poor``)."""
    sequence = upper("sequence")
    scores = col("quality_scores")
    valid_reads = select_valid_records(reads, READS, "sequence", scores).where(
        size(scores) >= min_length
    )
    low_quality_offsets = indices_where(
        scores, lambda i: ~coalesce(scores[i] >= min_score, lit(False))
    )
    ambiguous_offsets = bind(
        split(sequence, ""),
        lambda bases: indices_where(bases, lambda i: bases[i] == "N"),
    )
    masked_offsets = when(
        sequence.contains("N"), array_union(low_quality_offsets, ambiguous_offsets)
    ).otherwise(low_quality_offsets)
    scored_reads = materialize(
        valid_reads.select(sequence.alias("sequence"), masked_offsets.alias("poor")),
        "reads",
    )
    _, possible_duplicates = split_by_key_uniqueness(scored_reads, ["sequence"])
    read_groups = group_by_content(possible_duplicates, "sequence")
    # These groups include every duplicate, so up to two rows each give the same split as all reads.
    capped_copies = array_repeat("sequence", least("n_copies", lit(2)).cast("int"))
    duplicate_keys = read_groups.distinct.select(
        explode(capped_copies).alias("sequence")
    )
    unique_reads, _ = split_by_key_uniqueness(
        scored_reads, ["sequence"], duplicate_keys
    )
    masked_counts = (
        read_groups.members.select("content_id", explode("poor").alias("at"))
        .groupBy("content_id", "at")
        .count()
        .groupBy("content_id")
        .agg(map_from_entries(collect_list(struct("at", "count"))).alias("poor"))
    )
    deduplicated_reads = read_groups.distinct.join(
        masked_counts, "content_id", "left"
    ).drop("content_id")
    one = lit(1).cast("bigint")
    unit_counts = map_from_arrays("poor", array_repeat(one, size("poor")))
    unique_reads = unique_reads.withColumns({"n_copies": one, "poor": unit_counts})
    return assign_unique_ids(unique_reads.unionByName(deduplicated_reads), "content_id")


@arrow_udf(ArrayType(IntegerType()))
def _find_mismatches(ours: pa.Array, theirs: pa.Array) -> pa.Array:
    """Return the positions where two equal-length sequences differ or contain N."""
    (read_bases, offsets), (ref_bases, _) = flatten_strings(ours), flatten_strings(
        theirs
    )
    positions = np.flatnonzero((read_bases != ref_bases) | (read_bases == ord("N")))
    mismatch_offsets = np.searchsorted(positions, offsets)
    positions -= np.repeat(offsets[:-1], np.diff(mismatch_offsets))
    return pa.ListArray.from_arrays(mismatch_offsets, positions.astype(np.int32))


def _high_quality_count(position: Column) -> Column:
    """Count the copies of an aligned read that have a high-quality base at a contig position."""
    from_start = position - col("start")
    from_end = col("end") - 1 - position
    read_offset = when(col("is_turned"), from_end).otherwise(from_start)
    return col("n_copies") - coalesce(
        try_element_at("poor", read_offset.cast("int")), lit(0)
    )


def _to_contig_differences(alignments: DataFrame) -> DataFrame:
    """Replace each alignment's sequences with its ``differences`` from the contig."""

    def build_difference(offset: Column) -> Column:
        position = col("start") + offset
        return struct(
            position.alias("base_position"),
            cut(col("piece"), offset, 1).alias("ref_base"),
            cut(col("sequence"), offset, 1).alias("alt_base"),
            _high_quality_count(position).alias("weight"),
        )

    binary_cols = {name: col(name).cast("binary") for name in ("sequence", "piece")}
    differences = transform("mismatches", build_difference).alias("differences")
    passthrough_cols = ["contig", "start", "end", "is_turned", "n_copies", "poor"]
    return alignments.withColumns(binary_cols).select(*passthrough_cols, differences)


def _find_alt_alleles(alignments: DataFrame, min_count: int) -> DataFrame:
    """Return alternate alleles at non-N sites with at least ``min_count`` high-quality bases."""
    return (
        alignments.select("contig", inline("differences"))
        .where((col("ref_base") != "N") & (col("weight") > 0))
        .groupBy(*_SITE_KEY, "ref_base", "alt_base")
        .agg(F.sum("weight").alias("alt_count"))
        .where(col("alt_count") >= min_count)
    )


def _compute_site_depths(alignments: DataFrame, sites: DataFrame) -> DataFrame:
    """Count the high-quality bases at ``sites`` without exploding any other contig positions."""

    def block_index(position: Column) -> Column:
        return floor(position / _POSITIONS_PER_BLOCK)

    position = col("base_position")
    first_position = col("start")
    last_position = col("end") - 1
    sites_by_block = sites.groupBy("contig", block_index(position).alias("block"))
    site_blocks = sites_by_block.agg(collect_set(position).alias("positions"))
    alignment_blocks = alignments.drop("differences").withColumn(
        "block",
        explode(F.sequence(block_index(first_position), block_index(last_position))),
    )
    return (
        salted_join(alignment_blocks, site_blocks, ["contig", "block"])
        .withColumn("base_position", explode("positions"))
        .where(position.between(first_position, last_position))
        .groupBy(*_SITE_KEY)
        .agg(F.sum(_high_quality_count(position)).alias("depth"))
    )
