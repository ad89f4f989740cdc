"""Assembly and contig statistics. Each file is one assembly; each valid contig is counted once."""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    arrow_udf,
    ceil,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    flatten,
    inline_outer,
    lit,
    max_by,
    monotonically_increasing_id,
    nullif,
    regexp_count,
    regexp_extract,
    size,
    sort_array,
    try_divide,
    upper,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import DoubleType, MapType, StringType

from strandline.functions.buffers import flatten_strings
from strandline.functions.letters import count_letters
from strandline.functions.orfs import open_reading_frames
from strandline.functions.windows import scan_windows
from strandline.operators.copies import group_by_content, expand_to_member_pairs
from strandline.operators.kmers import build_kmer_sketches, merge_band_sketches
from strandline.operators.skew import (
    explode_blocks,
    join_with_full_parallelism,
    assign_block,
    with_group_aggregates,
)
from strandline.operators.validation import filter_valid, select_valid_records
from strandline.tables import CONTIGS, PROTEINS, RECORD_KEY
from strandline.workspace import materialize

_N_BANDS, _BAND_WIDTH = 170, 3
_TETRANUCLEOTIDES = ["".join(bases) for bases in itertools.product("ACGT", repeat=4)]
_PROFILES_PER_STEP = 512
_LETTERS_PER_STEP = 1 << 17


def summarize_assemblies(contigs: DataFrame) -> DataFrame:
    """Compute the size, N50, L50, GC content and gap count of each assembly.

    Contigs are pre-aggregated by length. An assembly of n bases has fewer than sqrt(2n) distinct
    lengths, so the window partition used for N50 stays small regardless of the contig count.
    """
    sequence = upper("sequence")
    length = col("length")
    n_contigs = col("n_contigs")
    metrics = {
        "n_gc": count_letters(sequence, "GC"),
        "n_unknown": count_letters(sequence, "N"),
        "n_gaps": regexp_count(sequence, lit("N+")),
    }
    by_length = (
        select_valid_records(
            contigs, CONTIGS, "length", *(m.alias(name) for name, m in metrics.items())
        )
        .where(length > 0)
        .groupBy("file_path", "length")
        .agg(
            count("*").alias("n_contigs"),
            *(F.sum(name).alias(name) for name in metrics),
        )
    )
    assembly_window = Window.partitionBy("file_path")
    longer_window = assembly_window.orderBy(length.desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    n_bases = F.sum(length * n_contigs)
    bases_to_half = n_bases.over(assembly_window) / 2 - zeroifnull(
        n_bases.over(longer_window)
    )
    n_needed = ceil(bases_to_half / length)
    l50 = when(
        n_needed.between(1, n_contigs),
        zeroifnull(F.sum(n_contigs).over(longer_window)) + n_needed,
    )
    return (
        by_length.withColumn("l50", l50)
        .groupBy("file_path")
        .agg(
            F.sum(n_contigs).alias("n_contigs"),
            n_bases.alias("total_bases"),
            F.max(length).alias("longest"),
            max_by(length, "l50").alias("n50"),
            F.max("l50").alias("l50"),
            try_divide(F.sum("n_gc"), n_bases - F.sum("n_unknown")).alias(
                "gc_fraction"
            ),
            F.sum("n_gaps").alias("n_gaps"),
        )
    )


def find_orfs(contigs: DataFrame, min_codons: int = 60) -> DataFrame:
    """Return one row per open reading frame, with its contig's key; see ``open_reading_frames``."""
    orfs = open_reading_frames(col("sequence"), min_codons)
    orf_rows = select_valid_records(contigs, CONTIGS, "sequence").select(
        *RECORD_KEY, inline_outer(orfs)
    )
    return orf_rows.dropna(subset="protein")


def orfs_to_proteins(orfs: DataFrame) -> DataFrame:
    """Convert ORFs to a protein table, with ids like ``orf_<contig>_<start>_<end>_<+|->``."""
    strand_sign = when(col("strand") > 0, "+").otherwise("-")
    columns = {
        "seq_id": concat_ws(
            "_", lit("orf"), "record_id", "orf_start", "orf_end", strand_sign
        ),
        "description": lit(""),
        "sequence": col("protein"),
        "length": F.length("protein").cast("bigint"),
        "record_id": monotonically_increasing_id(),
    }
    return PROTEINS.project(orfs.withColumns(columns))


def find_similar_assemblies(
    contigs: DataFrame, k: int = 21, min_similarity: float = 0.3
) -> DataFrame:
    """Find assembly pairs whose estimated k-mer Jaccard similarity is at least ``min_similarity``.

    Each assembly is sketched as its minimum k-mer hash in each of 510 bins (one-permutation
    MinHash), which gives a standard error of about 0.02. Only sketches that match on a full LSH
    band of three bins are compared. This retains nearly all pairs with a similarity of 0.3 or
    more, and very few unrelated ones.
    """
    sketches = group_by_content(
        build_kmer_sketches(
            filter_valid(contigs, CONTIGS), "file_path", k, _N_BANDS, _BAND_WIDTH
        )
        .groupBy("file_path", "band")
        .agg(merge_band_sketches(_BAND_WIDTH))
        .groupBy("file_path")
        .agg(sort_array(collect_list("hashes")).alias("bands")),
        "bands",
    )
    distinct_sketches = sketches.distinct
    self_pairs = distinct_sketches.where(col("n_copies") > 1).select(
        "content_id", "content_id"
    )
    pairs = _lsh_candidate_pairs(distinct_sketches).union(self_pairs)
    hashes = flatten("bands")
    with_bins = distinct_sketches.select(
        "content_id", hashes, hashes.cast("array<int>")
    )
    for side in "ab":
        pairs = pairs.join(
            with_bins.toDF(f"id_{side}", side, f"bins_{side}"), f"id_{side}"
        )
    jaccard_estimate = size(array_intersect("a", "b")) / size(
        array_union("bins_a", "bins_b")
    )
    scored_pairs = pairs.select(
        "id_a", "id_b", jaccard_estimate.alias("approx_similarity")
    )
    similar_pairs = scored_pairs.where(col("approx_similarity") >= min_similarity)
    path_pairs = expand_to_member_pairs(similar_pairs, sketches, "file_path")
    return path_pairs.withColumnsRenamed({"member_a": "path_a", "member_b": "path_b"})


def _lsh_candidate_pairs(sketches: DataFrame) -> DataFrame:
    bands = sketches.select("content_id", explode("bands").alias("hashes")).select(
        col("content_id").alias("id"), xxhash64("hashes").alias("band")
    )
    bucket_size = col("holders")
    with_counts = with_group_aggregates(bands, ["band"], count("*").alias("holders"))
    shared_bands = materialize(with_counts.where(bucket_size > 1), "shared-bands")
    left = shared_bands.select(
        "band", assign_block("id", bucket_size).alias("block"), col("id").alias("id_a")
    )
    right = shared_bands.select(
        "band", explode_blocks(bucket_size).alias("block"), col("id").alias("id_b")
    )
    pairs = join_with_full_parallelism(left, right, ["band", "block"]).where(
        "id_a < id_b"
    )
    return pairs.select("id_a", "id_b").distinct()


@arrow_udf(MapType(StringType(), DoubleType()))
def composition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Compute the relative frequencies of each sequence's overlapping tetranucleotides.

    Working memory is independent of both batch size and sequence length.
    """
    for sequences in batches:
        for start in range(0, len(sequences), _PROFILES_PER_STEP):
            yield _tetranucleotide_frequencies(
                sequences[start : start + _PROFILES_PER_STEP]
            )


def _tetranucleotide_frequencies(sequences: pa.Array) -> pa.Array:
    bases, offsets = flatten_strings(sequences)
    counts = np.zeros((len(sequences), len(_TETRANUCLEOTIDES)), np.int64)
    for start in range(0, len(bases), _LETTERS_PER_STEP):
        buffers = map(
            pa.py_buffer, (offsets.clip(start, start + _LETTERS_PER_STEP + 3), bases)
        )
        for windows in scan_windows(
            pa.LargeStringArray.from_buffers(len(sequences), *buffers), 4
        ):
            np.add.at(
                counts.ravel(),
                windows.rows() * len(_TETRANUCLEOTIDES)
                + windows.kmers(canonical=False),
                1,
            )
    row_idx, kmer_idx = np.nonzero(counts)
    map_offsets = np.searchsorted(row_idx, np.arange(len(sequences) + 1))
    frequencies = counts[row_idx, kmer_idx] / counts.sum(axis=1)[row_idx]
    return pa.MapArray.from_arrays(
        map_offsets, pa.array(_TETRANUCLEOTIDES).take(kmer_idx), frequencies
    )


def build_taxon_examples(contigs: DataFrame) -> DataFrame:
    """Return each contig's composition as ``vector`` and its description's ``taxon=`` as ``label``."""
    label = nullif(regexp_extract("description", r"(?:\A| )taxon=([^ ]*)", 1), lit(""))
    labelled = select_valid_records(contigs, CONTIGS, label.alias("label"), "sequence")
    return labelled.select(
        *RECORD_KEY, "label", composition("sequence").alias("vector")
    )
