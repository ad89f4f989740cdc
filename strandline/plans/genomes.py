"""Queries on assemblies and proteomes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from strandline.jobs.learn import train_classifier
from strandline.operators import assemblies, proteins
from strandline.sources.dataset import read_table
from strandline.sources.stored import store_table
from strandline.tables import PROTEINS, RECORD_KEY
from strandline.workspace import materialize, new_scratch_path


def assembly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute completeness and contiguity statistics for each assembly.

    Returns one row per file with its contig and base counts, longest contig, N50, L50, GC content
    and gaps.
    """
    return assemblies.summarize_assemblies(read_table(spark, data_dir, "contigs"))


def approx_assembly_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of assemblies that come from closely related strains.

    Returns one row per pair whose 21-mer sets have an estimated Jaccard similarity of at least 0.3.
    """
    return assemblies.find_similar_assemblies(read_table(spark, data_dir, "contigs"))


def contig_open_reading_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find open reading frames (ORFs) in the contigs and write their translations to a protein table.

    Returns one row per ORF of at least 60 codons from an ATG to a stop codon, on either strand.
    """
    contigs = read_table(spark, data_dir, "contigs")
    orfs = materialize(assemblies.find_orfs(contigs), "frames")
    store_table(
        assemblies.orfs_to_proteins(orfs), PROTEINS, new_scratch_path(spark, "proteins")
    )
    return orfs


def contig_taxon_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on the 4-mers of labelled contigs and predict a taxon for every contig.

    Returns one row per contig. A fifth of the contigs are held out from training and used to log
    the saved model's accuracy.
    """
    examples = assemblies.build_taxon_examples(read_table(spark, data_dir, "contigs"))
    is_holdout = col("record_id") % 5 == 0
    model_path = new_scratch_path(spark, "taxon-model")
    return train_classifier(examples, RECORD_KEY, is_holdout, model_path).predictions


def protein_nonredundant_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate proteins by sequence so that expensive searches run once per distinct sequence.

    Returns one row per distinct sequence with its copy count, file count and first occurrence.
    These representatives are written to a protein table.
    """
    catalog = materialize(
        proteins.build_protein_catalog(read_table(spark, data_dir, "proteins")),
        "catalogue",
    )
    store_table(
        proteins.catalog_to_proteins(catalog),
        PROTEINS,
        new_scratch_path(spark, "proteins"),
    )
    return catalog


def protein_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the proteins of all proteomes into families by sequence similarity.

    Returns one row per protein with its family's first member, size and file count. Two proteins
    are linked if they share at least half of their 8-mers.
    """
    return proteins.families(read_table(spark, data_dir, "proteins"))
