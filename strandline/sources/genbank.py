"""Parse features and DNA sequences from GenBank files, and format feature tables as GenBank."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    element_at,
    flatten,
    greatest,
    length,
    lit,
    map_keys,
    posexplode,
    regexp_extract,
    regexp_replace,
    rpad,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    zip_with,
)

from strandline.functions import genbank
from strandline.functions.columns import (
    expand_struct_once,
    replace_all,
    normalize_newlines,
)
from strandline.functions.letters import ascii_upper
from strandline.sources.records import RecordFormat, line_prefix_delimiter
from strandline.tables import CONTIGS, FEATURES, INDEXED_FEATURES, REGION_KEY

GENBANK_EXTENSIONS = ("gb", "gbk", "gbff")
FEATURE_KEY = (*REGION_KEY, "feature_index")
LOCATION_WITHOUT_NUMBER = "location_without_number"

# Layout of the region files written by an annotation tool: dataset/genome/name.regionNNN.gbk.
REGION_PATTERN = "*/*/*.region*.gbk"


def is_region_file(relative_path: Column) -> Column:
    """Return whether a path relative to a results directory matches ``REGION_PATTERN``."""
    return relative_path.rlike(r"\A[^/]*/[^/]*/[^/]*\.region[^/]*\.gbk\z")


def region_path() -> Column:
    """Build a feature's source file path by joining the ``REGION_KEY`` columns with '/'."""
    return concat_ws("/", *REGION_KEY)


def _add_region_key(files: DataFrame) -> DataFrame:
    """Derive ``REGION_KEY`` from the last three path components, skipping shorter paths."""
    components = split("file_path", "/")
    key_cols = [
        element_at(components, i).alias(name) for i, name in enumerate(REGION_KEY, -3)
    ]
    return files.where(array_size(components) >= len(REGION_KEY)).select(
        *key_cols, normalize_newlines(col("body")).alias("text")
    )


def _explode_features(files: DataFrame, per_table: Column) -> DataFrame:
    def add_index(features: Column, table_index: Column) -> Column:
        return transform(features, lambda feature: struct(table_index, feature))

    cols = posexplode(flatten(transform(per_table, add_index))).alias(
        "feature_index", "tagged"
    )
    exploded = (
        _add_region_key(files)
        .select(*REGION_KEY, cols)
        .select(*FEATURE_KEY, "tagged.*")
        .toDF(*FEATURE_KEY, "table_index", "feature")
    )
    return exploded.withColumn("feature_index", col("feature_index").cast("bigint"))


@cache
def _feature_expressions() -> dict[str, Column]:
    """Build the feature parsing expressions.

    Cached because they are slow to build and streaming jobs need them for every micro-batch.
    """
    feature = col("feature")
    return {
        "per_table": transform(
            genbank.extract_feature_tables(col("text")), genbank.features_of
        ),
        "location": genbank.location(feature),
        "bounds": expand_struct_once(genbank.outer_bounds(col("location"))),
        "feature_type": genbank.feature_type(feature),
        "feature_qualifiers": genbank.parse_qualifiers(feature),
    }


def split_features(files: DataFrame) -> DataFrame:
    """Return one row per feature with its text, location, bounds and drop ``reason``, if any."""
    exprs = _feature_expressions()
    return (
        _explode_features(files, exprs["per_table"])
        .withColumn("location", exprs["location"])
        .select("*", exprs["bounds"].alias("feature_start", "feature_end"))
        .withColumn(
            "reason", when(col("feature_end").isNull(), LOCATION_WITHOUT_NUMBER)
        )
    )


def parse_features(features: DataFrame) -> DataFrame:
    """Parse the valid rows from ``split_features`` into a feature table with ``feature_index``."""
    parsed = {
        name: _feature_expressions()[name]
        for name in ("feature_type", "feature_qualifiers")
    }
    return INDEXED_FEATURES.project(
        features.where(col("reason").isNull()).withColumns(parsed)
    )


def extract_features(files: DataFrame) -> DataFrame:
    """Extract a feature table from a file table without a shuffle."""
    return parse_features(split_features(files))


def extract_location_parts(files: DataFrame) -> DataFrame:
    """Return one row per range in each feature's location, with its strand and accession."""
    parts = split_features(files).select(
        *FEATURE_KEY,
        posexplode(genbank.location_parts(col("location"))).alias("part_index", "part"),
    )
    return parts.where(col("part.bounds.end").isNotNull()).select(
        *FEATURE_KEY,
        col("part_index").cast("bigint"),
        "part.accession",
        col("part.bounds.start").alias("part_start"),
        col("part.bounds.end").alias("part_end"),
        "part.strand",
        "part.is_open",
    )


def extract_cds_nucleotides(files: DataFrame) -> DataFrame:
    """Return the ``nucleotides`` of each CDS feature, or null if its location cannot be resolved.

    Sequences are extracted before features are exploded, so a record's DNA is not copied per gene.
    """

    def extract_genes(table: Column, dna_bytes: Column) -> Column:
        def extract_gene(feature: Column) -> Column:
            location = genbank.location(feature)
            has_bounds = genbank.outer_bounds(location).end.isNotNull()
            return when(
                (genbank.feature_type(feature) == "CDS") & has_bounds,
                struct(
                    genbank.extract_location_sequence(location, dna_bytes).alias(
                        "nucleotides"
                    )
                ),
            )

        return transform(genbank.features_of(table), extract_gene)

    text = col("text")
    dna = genbank.extract_origin_sequences(text).cast("array<binary>")
    genes = _explode_features(
        files, zip_with(genbank.extract_feature_tables(text), dna, extract_genes)
    )
    return genes.where(col("feature").isNotNull()).select(
        *FEATURE_KEY, "feature.nucleotides"
    )


def _format_feature() -> Column:
    key = col("feature_type")
    qualifiers = col("feature_qualifiers")
    start = col("feature_start") + 1
    end = col("feature_end")
    location = when(start == end + 1, concat_ws("^", end, start)).otherwise(
        concat_ws("..", start, end)
    )

    def format_qualifier(name: Column) -> Column:
        def format_line(value: Column) -> Column:
            escaped = replace_all(value, {'"': '""', "\r": " ", "\n": " "})
            return concat(lit(" " * 21 + "/"), name, lit('="'), escaped, lit('"\n'))

        return array_join(transform(qualifiers[name], format_line), "")

    key_field = concat(lit(" " * 5), rpad(key, greatest(length(key), lit(15)), " "))
    lines = array_join(
        transform(sort_array(map_keys(qualifiers)), format_qualifier), ""
    )
    return concat(key_field, lit(" "), location, lit("\n"), lines)


def format_genbank_records(features: DataFrame) -> DataFrame:
    """Return one GenBank record per source file, as ``REGION_KEY``, ``n_features`` and ``body``.

    Each ``body`` is a single value, so it is as large as its source file's entire feature table.
    """
    sortable = struct(
        "feature_start", -col("feature_end"), _format_feature().alias("text")
    )
    body = concat(
        lit("LOCUS       "),
        col("file_name"),
        lit("\nFEATURES             Location/Qualifiers\n"),
        array_join(sort_array(collect_list("feature")).text, ""),
        lit("//\n"),
    )
    return (
        FEATURES.project(features)
        .select(*REGION_KEY, sortable.alias("feature"))
        .groupBy(*REGION_KEY)
        .agg(count("*").alias("n_features"), body.alias("body"))
    )


_LOCUS_NAME_REGEX = r"\A[^ ]++ ++([^ ]++)"
_DEFINITION_REGEX = r"\nDEFINITION([^\n]*+(?:\n [^\n]*+)*+)"
_TERMINATED_ORIGIN_REGEX = r"\nORIGIN[^\n]*+((?:[^\n]++|\n(?!//))*+)\n//"


def _parse_contig(lines: Column) -> dict[str, Column]:
    text = array_join(lines, "\n")
    definition = split(regexp_extract(text, _DEFINITION_REGEX, 1), "\n")
    bases = regexp_replace(
        regexp_extract(text, _TERMINATED_ORIGIN_REGEX, 1), r"[0-9 \n]+", ""
    )
    return {
        "seq_id": regexp_extract(lines[0], _LOCUS_NAME_REGEX, 1),
        "description": array_join(transform(definition, lambda line: trim(line)), " "),
        "sequence": ascii_upper(bases),
        "length": length(bases).cast("bigint"),
    }


# Record format for whole-genome DNA. It uses only the API available to user-defined formats.
GENBANK_CONTIGS = RecordFormat(
    table_type=CONTIGS,
    delimiter=line_prefix_delimiter("LOCUS"),
    parse=_parse_contig,
    defects={
        "no_name": lambda lines: ~lines[0].rlike(_LOCUS_NAME_REGEX),
        "no_sequence": lambda lines: ~array_join(lines, "\n").rlike(
            _TERMINATED_ORIGIN_REGEX
        ),
    },
)
