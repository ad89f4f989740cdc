"""Tables derived from a feature table: regions, genes, proteins and their overlap and containment."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from strandline.functions.genbank import first_qualifier, qualifier_values
from strandline.operators.intervals import (
    Bounds,
    count_contained,
    count_covered_bases,
    join_contained,
    join_overlapping,
    section_index,
)
from strandline.operators.skew import with_row_number, with_running_total
from strandline.sources.genbank import FEATURE_KEY, region_path
from strandline.tables import PROTEINS, REGION_KEY

_BOUNDS = ("feature_start", "feature_end")
_LOCATION_KEY = (*REGION_KEY, *_BOUNDS)
_CDS_BOUNDS = ("cds_start", "cds_end")


def filter_by_feature_type(features: DataFrame, feature_type: str) -> DataFrame:
    """Return the features of the given type."""
    return features.where(col("feature_type") == feature_type)


def _select_intervals(
    features: DataFrame, feature_type: str, bounds: Bounds
) -> DataFrame:
    return (
        filter_by_feature_type(features, feature_type)
        .select(*_LOCATION_KEY)
        .toDF(*REGION_KEY, *bounds)
        .distinct()
    )


def _array_join_or_null(values: Column, separator: str) -> Column:
    return when(array_size(values) > 0, array_join(values, separator))


def explode_qualifiers(indexed_features: DataFrame) -> DataFrame:
    """Return one row per qualifier value, numbered by ``value_index`` per feature and qualifier."""
    qualifiers = explode_outer("feature_qualifiers").alias("qualifier_name", "values")
    values = posexplode("values").alias("value_index", "qualifier_value")
    return (
        indexed_features.select(*FEATURE_KEY, qualifiers)
        .select(*FEATURE_KEY, "qualifier_name", values)
        .withColumn("value_index", col("value_index").cast("bigint"))
    )


def build_region_table(features: DataFrame) -> DataFrame:
    """Return one row per region with its products, contig-edge flag and gene count."""
    edge_values = qualifier_values("contig_edge")
    at_edge = when(array_contains(edge_values, "True"), True).when(
        array_contains(edge_values, "False"), False
    )
    product = explode_outer(qualifier_values("product"))
    regions = (
        filter_by_feature_type(features, "region")
        .select(*_LOCATION_KEY, at_edge.alias("at_edge"), product.alias("product"))
        .groupBy(*_LOCATION_KEY)
        .agg(
            _array_join_or_null(sort_array(collect_set("product")), ";").alias(
                "products"
            ),
            F.max("at_edge").alias("contig_edge"),
        )
    )
    region_intervals = _select_intervals(features, "region", _BOUNDS)
    genes = _select_intervals(features, "CDS", _CDS_BOUNDS)
    gene_counts = count_contained(
        region_intervals, genes, REGION_KEY, _BOUNDS, _CDS_BOUNDS
    )
    return regions.join(
        gene_counts.withColumnRenamed("count", "n_cds"), list(_LOCATION_KEY)
    )


def build_gene_table(features: DataFrame) -> DataFrame:
    """Return one row per CDS feature, with its main qualifiers flattened into columns."""
    return filter_by_feature_type(features, "CDS").select(
        *_LOCATION_KEY,
        *(
            first_qualifier(name).alias(name)
            for name in ("locus_tag", "product", "translation")
        ),
        _array_join_or_null(qualifier_values("note"), "; ").alias("notes"),
    )


def extract_translations(features: DataFrame) -> DataFrame:
    """Return distinct CDS translations as a protein table, named by locus tag or else coordinates."""
    fallback_id = concat_ws("_", lit("cds"), *_BOUNDS)
    proteins = (
        filter_by_feature_type(features, "CDS")
        .select(
            region_path().alias("file_path"),
            coalesce(first_qualifier("locus_tag"), fallback_id).alias("seq_id"),
            first_qualifier("translation").alias("sequence"),
        )
        .where(col("sequence") != "")
        .distinct()
    )
    numbered = with_row_number(
        proteins, ["file_path"], ["seq_id", "sequence"], "number"
    )
    derived_cols = {
        "description": lit(""),
        "length": F.length("sequence").cast("bigint"),
        "record_id": col("number") - 1,
    }
    return PROTEINS.project(numbered.withColumns(derived_cols))


def summarize_feature_types(features: DataFrame) -> DataFrame:
    """Count the distinct features and covered bases per genome and feature type."""
    group_keys = ["dataset_name", "genome_name", "feature_type"]
    file_keys = [*group_keys, "file_name"]
    intervals = features.select(*file_keys, *_BOUNDS)
    length = greatest(col("feature_end") - col("feature_start"), lit(0))
    return (
        intervals.distinct()
        .groupBy(*file_keys)
        .agg(count("*").alias("n_features"), F.max(length).alias("longest"))
        .join(count_covered_bases(intervals, file_keys, _BOUNDS), file_keys, "left")
        .groupBy(*group_keys)
        .agg(
            F.sum("n_features").alias("n_features"),
            count("*").alias("n_files"),
            F.max("longest").alias("longest"),
            zeroifnull(F.sum("covered_bases")).alias("covered_bases"),
        )
    )


def find_protocluster_genes(features: DataFrame) -> DataFrame:
    """Join each protocluster to the genes that overlap it, ranked by position."""
    proto_bounds = ("proto_start", "proto_end")
    pairs = join_overlapping(
        _select_intervals(features, "protocluster", proto_bounds),
        _select_intervals(features, "CDS", _CDS_BOUNDS),
        REGION_KEY,
        proto_bounds,
        _CDS_BOUNDS,
    )
    overlap = least("proto_end", "cds_end") - greatest("proto_start", "cds_start")
    overlapping = pairs.where(overlap > 0).withColumns(
        {
            "overlap_bases": overlap,
            "inside": overlap == col("cds_end") - col("cds_start"),
        }
    )
    keys = [*REGION_KEY, *proto_bounds]
    return with_running_total(
        overlapping, keys, _CDS_BOUNDS, section_index("cds_start"), lit(1), "gene_rank"
    )


def build_domain_architectures(features: DataFrame) -> DataFrame:
    """List the domains contained in each gene, ordered by position and joined with '>'."""
    genes = _select_intervals(features, "CDS", _BOUNDS)
    hit_bounds = ("hit_start", "hit_end")
    hits = (
        filter_by_feature_type(features, "domain")
        .select(*_LOCATION_KEY, explode(qualifier_values("domain_id")))
        .toDF(*REGION_KEY, *hit_bounds, "domain")
        .distinct()
    )
    sorted_domains = sort_array(collect_list(struct(*hit_bounds, "domain"))).domain
    architectures = (
        join_contained(genes, hits, REGION_KEY, _BOUNDS, hit_bounds)
        .groupBy(*_LOCATION_KEY)
        .agg(
            count("*").alias("n_domains"),
            array_join(sorted_domains, ">").alias("architecture"),
        )
    )
    return genes.join(architectures, list(_LOCATION_KEY), "left").fillna(
        {"n_domains": 0, "architecture": ""}
    )
