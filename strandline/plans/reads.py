"""Queries that profile, clean and match the reads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from strandline.functions.quality import format_scores
from strandline.operators import placements, read_cleanup, read_matching, read_profiles
from strandline.operators.correction import correct_reads
from strandline.operators.unitigs import assemble_unitigs, unitigs_to_contigs
from strandline.sources.dataset import read_table
from strandline.sources.stored import store_table
from strandline.tables import CONTIGS, READS, RECORD_KEY, TRIMMED_READS
from strandline.workspace import new_scratch_path, temporary_tables

# Prefix of the sequencing adapter.
ADAPTER = "CTGACCGTAGGTC"


def _load_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "seq_reads")


def read_yield_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sequencing yield per file, per run and overall.

    Returns one row per group at each rollup level, with the valid read count, base count, GC
    content, fraction of scores at or above Q30, and mean quality score.
    """
    return read_profiles.build_yield_report(_load_reads(spark, data_dir))


def read_quality_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile base content and quality by read position to detect bad cycles and guide trimming.

    Returns one row per run and position with the count of each base, the mean quality score and the
    exact score quartiles.
    """
    return read_profiles.build_position_profile(_load_reads(spark, data_dir))


def approx_read_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of read length and mean read quality for each run.

    Returns one row per run and percentile (5, 25, 50, 75 and 95), with a rank error of at most 0.1%.
    """
    return read_profiles.compute_read_quantiles(_load_reads(spark, data_dir))


def read_kmer_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 21-mer spectrum of the reads, which indicates sequencing depth and error rate.

    Returns one row per multiplicity with the number of distinct 21-mers at that multiplicity,
    counting occurrences on either strand.
    """
    return read_profiles.compute_kmer_spectrum(_load_reads(spark, data_dir))


def approx_distinct_kmers_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct 21-mers in the reads to predict assembly memory requirements.

    Returns one row per run plus a grand total, with the exact occurrence count and an approximate
    distinct count with about 1% relative error.
    """
    return read_profiles.estimate_distinct_kmers(_load_reads(spark, data_dir))


def approx_overrepresented_kmers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overrepresented 21-mers, such as those from adapters and other contaminants.

    Returns one row per 21-mer that accounts for at least 1 in 5,000 occurrences. The result may
    include false positives just below that threshold.
    """
    return read_profiles.find_overrepresented_kmers(_load_reads(spark, data_dir))


def read_adapter_quality_trim(
    spark: SparkSession, data_dir: str, adapter: str = ADAPTER
) -> DataFrame:
    """Trim adapters and low-quality ends from the reads and write the result to a read table.

    Returns one row per read that retains at least 30 bases after both ends are trimmed to a quality
    score of 20 or more.
    """
    trimmed = read_cleanup.trim_reads(_load_reads(spark, data_dir), adapter)
    trimmed = store_table(trimmed, TRIMMED_READS, new_scratch_path(spark, "trimmed"))
    scores = format_scores(col("quality_scores"), null_as="0").alias("scores")
    return trimmed.select(
        *RECORD_KEY, "had_adapter", "trim_start", "sequence", "length", scores
    )


def read_duplicates_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark PCR duplicates, which would otherwise inflate depth.

    Returns one row per read. Among reads with the same file and sequence, all but the
    highest-quality one are marked as duplicates.
    """
    return read_cleanup.mark_duplicates(_load_reads(spark, data_dir))


def read_pair_overlap_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping mates into a single longer, more accurate read.

    Returns one row per pair. The merged columns are null unless the mates overlap by at least 20
    bases with a mismatch rate of at most 10%.
    """
    return read_cleanup.merge_mates(read_table(spark, data_dir, "read_pairs"))


def read_pairs_subsample(
    spark: SparkSession, data_dir: str, per_file: int = 25
) -> DataFrame:
    """Sample the same number of pairs from each file to compare libraries at equal depth.

    Returns one row per sampled pair. Sampling is uniform and deterministic, regardless of row order
    or partitioning.
    """
    sampled = read_cleanup.subsample_pairs(
        read_table(spark, data_dir, "read_pairs"), per_file
    )
    return sampled.select(*RECORD_KEY, "n_available", "sequence", "sequence_2")


def read_contig_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each read to a contig, to profile a sample or to screen out contaminants.

    Returns one row per read with the contig that shares the most 31-mers with it, the shared 31-mer
    count, and the number of tied contigs.
    """
    contigs = read_table(spark, data_dir, "contigs")
    return read_matching.assign_to_contigs(_load_reads(spark, data_dir), contigs)


def contig_read_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute read coverage and depth for each contig.

    Returns one row per contig with the number of exact, full-length read alignments on either
    strand, the number of bases covered and the mean depth.
    """
    contigs = read_table(spark, data_dir, "contigs")
    return placements.contig_depth(_load_reads(spark, data_dir), contigs)


def read_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the reads into clusters that can be assembled independently.

    Returns one row per read with its cluster's first read and size. Reads are linked by shared
    31-mers that occur in at most 50 reads.
    """
    return read_matching.cluster_reads(_load_reads(spark, data_dir))


def read_error_correct(
    spark: SparkSession, data_dir: str, min_count: int = 3
) -> DataFrame:
    """Correct miscalled bases using solid (frequent) 21-mers and write the result to a read table.

    Returns one row per read with its upper-case sequence, the number of positions not covered by a
    solid 21-mer, and how many of those were corrected. A position is corrected only if exactly one
    substitution fixes it.
    """
    corrected = correct_reads(_load_reads(spark, data_dir), min_count=min_count)
    store_table(READS.project(corrected), READS, new_scratch_path(spark, "corrected"))
    return corrected.select(*RECORD_KEY, "sequence", "n_suspect", "n_corrected")


def read_unitig_assembly(
    spark: SparkSession, data_dir: str, min_count: int = 2
) -> DataFrame:
    """Assemble the reads into unitigs and write them to a contig table.

    Returns one row per maximal non-branching path of 31-mers seen at least ``min_count`` times,
    with the sum of its 31-mer counts and whether it is circular.
    """
    unitigs = assemble_unitigs(_load_reads(spark, data_dir), min_count=min_count)
    with temporary_tables():
        contigs = unitigs_to_contigs(unitigs, "unitigs.fa")
        store_table(contigs, CONTIGS, new_scratch_path(spark, "contigs"))
    return unitigs


def contig_variant_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the reads to the contigs with up to 3% mismatches and call single-nucleotide variants.

    Returns one row per 0-based position and alternate allele supported by at least three
    high-quality base calls and at least 20% of the depth.
    """
    contigs = read_table(spark, data_dir, "contigs")
    return placements.call_variants(_load_reads(spark, data_dir), contigs)
