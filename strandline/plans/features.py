"""Queries that parse region files, and that export or summarise the feature table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from strandline.jobs import exports, regions
from strandline.operators import features
from strandline.operators.layout import fan_out
from strandline.operators.versions import diff_by_file
from strandline.plans.reports import compute_checksums, flatten_features
from strandline.sources import genbank
from strandline.sources.dataset import read_archives, read_table
from strandline.sources.stored import REPLACED, StoredTable, store_table
from strandline.sources.tsv import ROWS_PER_FILE
from strandline.tables import FEATURES, PROTEINS, RECORD_KEY, REGION_KEY
from strandline.workspace import new_scratch_path


def _read_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "region_features")


def _read_region_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return fan_out(
        regions.region_files(spark, read_table(spark, data_dir, "region_files"))
    )


def region_files_to_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse an annotation tool's region files and write them to a single feature table.

    Returns one row per feature with its file, type, outer bounds and qualifiers. Features whose
    location has no numeric coordinate are dropped, and their count is logged.
    """
    files = read_table(spark, data_dir, "region_files")
    return flatten_features(
        regions.extract_features(spark, files, new_scratch_path(spark, "features"))
    )


def region_parts_to_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse region files packed into large part files and write them to a single feature table.

    Packing avoids millions of small-file reads. The output has the same format as
    ``region_files_to_features``; files packed more than once are not deduplicated.
    """
    part_files = read_archives(spark, data_dir, "regions")
    output_path = new_scratch_path(spark, "features")
    return flatten_features(
        regions.extract_features(spark, part_files, output_path, packed=True)
    )


def region_files_pack(
    spark: SparkSession, data_dir: str, n_parts: int = 8
) -> DataFrame:
    """Pack the region files into large part files that the feature parser can also read.

    Returns one row per member read back from the output, with its size and MD5 checksum for
    integrity verification.
    """
    files = read_table(spark, data_dir, "region_files")
    return compute_checksums(
        regions.pack_regions(spark, files, new_scratch_path(spark, "parts"), n_parts)
    )


def region_features_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the region files into a copy of the feature table twice to demonstrate idempotency.

    A file's new features replace all its existing ones, so the second run changes nothing. Returns
    one row per file in the final table, with its ``outcome`` ('kept', 'replaced' or 'inserted') and
    totals.
    """
    existing_df = _read_features(spark, data_dir)
    target_path = new_scratch_path(spark, "features")
    files = read_table(spark, data_dir, "region_files")
    store_table(existing_df, FEATURES, target_path)
    regions.upsert_features(spark, files, target_path)
    merged_df = regions.upsert_features(spark, files, target_path)
    totals = merged_df.groupBy(*REGION_KEY).agg(
        count("*").alias("n_features"),
        count_if(col("feature_type") == "CDS").alias("n_cds"),
        F.sum(col("feature_end") - col("feature_start")).alias("span_sum"),
    )
    existing_keys = existing_df.select(*REGION_KEY)
    upserted_keys = (
        StoredTable(spark, FEATURES, target_path)
        .ledger(REPLACED, existing_keys.schema)
        .drop("batch")
    )
    for flag_name, keys in {"is_old": existing_keys, "is_new": upserted_keys}.items():
        totals = totals.join(
            keys.distinct().withColumn(flag_name, lit(True)), [*REGION_KEY], "left"
        )
    upsert_outcome = when(col("is_old"), "replaced").otherwise("inserted")
    outcome = when(col("is_new"), upsert_outcome).otherwise("kept")
    return totals.select(
        *REGION_KEY, outcome.alias("outcome"), "n_features", "n_cds", "span_sum"
    )


def region_features_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the changes that upserting the region files would make to the feature table.

    Use this to review the output of a new annotation tool version before overwriting any data.
    Returns one row per region file that has features; see ``diff_by_file``.
    """
    incoming_df = genbank.extract_features(_read_region_files(spark, data_dir))
    return diff_by_file(_read_features(spark, data_dir), incoming_df, FEATURES)


def feature_qualifier_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the qualifiers in the region files so they can be queried with simple filters.

    Returns one row per value, unwrapped, unquoted and indexed by feature and qualifier name.
    """
    return features.explode_qualifiers(
        genbank.extract_features(_read_region_files(spark, data_dir))
    )


def feature_location_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the individual ranges and strands of feature locations, which outer bounds omit.

    Returns one row per range with its bounds, strand, remote accession and whether an end is
    partial.
    """
    return genbank.extract_location_parts(_read_region_files(spark, data_dir))


def cds_nucleotide_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the nucleotide sequence of each CDS from its region file, for alignment or synthesis.

    Returns one row per CDS, accounting for strand and joined ranges. ``nucleotides`` is null if the
    location cannot be resolved within the record.
    """
    return genbank.extract_cds_nucleotides(_read_region_files(spark, data_dir))


def features_genbank_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the feature table as packed GenBank text that can be parsed again.

    Returns one row per source file with its feature count and GenBank record.
    """
    return exports.export_genbank(
        _read_features(spark, data_dir), new_scratch_path(spark, "genbank")
    )


def cluster_table_tsv_export(
    spark: SparkSession, data_dir: str, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Export the gene-cluster regions as chunked TSV files for tools outside Spark.

    Returns one row per region read back from the export, with its products, whether it touches a
    contig edge, and the genes it contains.
    """
    output_path = new_scratch_path(spark, "regions")
    return exports.export_regions(
        _read_features(spark, data_dir), output_path, rows_per_file
    )


def cds_table_tsv_export(
    spark: SparkSession, data_dir: str, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Export the CDS features as chunked TSV files for tools outside Spark.

    Returns one row per CDS read back from the export, with its locus tag, product, translation and
    notes.
    """
    output_path = new_scratch_path(spark, "genes")
    return exports.export_genes(
        _read_features(spark, data_dir), output_path, rows_per_file
    )


def cds_proteins_fasta_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the CDS translations as a protein table and as FASTA files for domain searches.

    Returns one row per distinct translation in each file. Invalid translations are stored
    separately and excluded from the FASTA output.
    """
    output_path = new_scratch_path(spark, "translations")
    proteins = exports.export_translations(
        _read_features(spark, data_dir), output_path
    ).all_rows()
    is_valid = PROTEINS.is_valid().alias("is_valid")
    return proteins.select(*RECORD_KEY, "seq_id", "sequence", "length", is_valid)


def genome_feature_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise coverage by feature type for comparison across genomes.

    Returns one row per genome and feature type with the distinct feature count, file count, maximum
    feature length, and bases covered after merging overlapping intervals.
    """
    return features.summarize_feature_types(_read_features(spark, data_dir))


def protocluster_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the genes that overlap each protocluster.

    Returns one row per protocluster and overlapping gene, with the overlap and the gene's rank by
    position.
    """
    return features.find_protocluster_genes(_read_features(spark, data_dir))


def cds_domain_architecture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the protein domain architecture of each CDS as an indicator of its function.

    Returns one row per CDS with its domains in sequence order, joined with '>'.
    """
    return features.build_domain_architectures(_read_features(spark, data_dir))
