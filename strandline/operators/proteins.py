"""Protein catalogs and families. Each valid record counts once and is compared by its residues."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    format_string,
    length,
    struct,
)

from strandline.functions.letters import normalize_protein
from strandline.functions.windows import protein_words
from strandline.operators.components import with_component
from strandline.operators.copies import group_by_content
from strandline.operators.layout import fan_out
from strandline.operators.similarity import similarity_groups
from strandline.operators.skew import with_group_aggregates
from strandline.operators.validation import select_valid_records
from strandline.tables import PROTEINS, RECORD_KEY
from strandline.workspace import materialize, stores_result


def _select_nonempty_proteins(proteins: DataFrame, *columns: str) -> DataFrame:
    residues = normalize_protein(col("sequence")).alias("residues")
    return select_valid_records(proteins, PROTEINS, residues, *columns)


def build_protein_catalog(proteins: DataFrame) -> DataFrame:
    """Return each distinct non-empty protein with its member and file counts and first record."""
    return (
        _select_nonempty_proteins(proteins, "seq_id")
        .where(col("residues") != "")
        .groupBy("residues")
        .agg(
            count("*").alias("n_members"),
            count_distinct("file_path").alias("n_files"),
            F.min(struct(*RECORD_KEY, "seq_id")).alias("first"),
        )
        .select("residues", "n_members", "n_files", "first.*")
    )


def catalog_to_proteins(catalog: DataFrame) -> DataFrame:
    """Convert a catalog to the protein table schema, with the counts in each description."""
    columns = {
        "description": format_string("members=%d files=%d", "n_members", "n_files"),
        "sequence": col("residues"),
        "length": length("residues").cast("bigint"),
    }
    return PROTEINS.project(catalog.withColumns(columns))


@stores_result
def families(
    proteins: DataFrame, word_length: int = 8, min_similarity: float = 0.5
) -> DataFrame:
    """Cluster proteins into families: connected components of identical or similar sequences.

    Similarity is the Jaccard index of their word (k-mer) sets. Each family is identified by its
    first protein's record key.
    """
    protein_groups = group_by_content(_select_nonempty_proteins(proteins), "residues")
    tokens = protein_words(col("residues"), word_length).alias("tokens")
    token_sets = fan_out(protein_groups.distinct, "content_id").select(
        "content_id", tokens
    )
    labels = similarity_groups(
        materialize(token_sets, "protein-words"), min_similarity, by_pairs=False
    )
    labeled_proteins = materialize(
        with_component(protein_groups.members, "content_id", labels), "families"
    )
    return with_group_aggregates(
        labeled_proteins,
        ["component"],
        F.min(struct(*RECORD_KEY)).alias("first"),
        count("*").alias("family_size"),
        count_distinct("file_path").alias("n_files"),
    ).select(
        *RECORD_KEY,
        col("first.file_path").alias("family_path"),
        col("first.record_id").alias("family_record_id"),
        "family_size",
        "n_files",
    )
