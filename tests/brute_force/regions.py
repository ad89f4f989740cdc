"""Brute-force reference queries for region files and the feature table."""

import itertools
import re
from collections import Counter
from fnmatch import fnmatchcase
from operator import attrgetter

from tests.brute_force.files import diff_row_sets, checksum_row, part_files
from tests.brute_force.sequences import (
    PROTEIN_ALPHABET,
    connected_components,
    count_pairwise_overlaps,
)
from tests.brute_force.text import (
    ACCESSION_REGEX,
    REGION_MARKER,
    extract_location_sequence,
    parse_genbank_features,
    group_by,
    parse_location_numbers,
)


def _region_files(data):
    return {
        row.file_path: row.body
        for row in data.region_files
        if row.file_path.count("/") == 2 and row.body is not None
        if fnmatchcase(row.file_path.split("/")[2], "*.region*.gbk")
    }


def _parse_region_files(data):
    files = _region_files(data).items()
    return {
        tuple(path.split("/")): parse_genbank_features(body) for path, body in files
    }


def _keyed_features(data):
    return [
        ((*file_key, f.index), f)
        for file_key, features in _parse_region_files(data).items()
        for f in features
    ]


def stored_features_by_file(data):
    return group_by(
        data.region_features, lambda f: (f.dataset_name, f.genome_name, f.file_name)
    )


def _bounds(feature):
    return feature.feature_start, feature.feature_end


def _filter_by_type(features, kind):
    return [feature for feature in features if feature.feature_type == kind]


def _intervals(features, kind):
    return sorted(set(map(_bounds, _filter_by_type(features, kind))))


def _qualifier_values(feature, name):
    return [
        value
        for value in feature.feature_qualifiers.get(name) or []
        if value is not None
    ]


def _first_qualifier_value(feature, name, default=None):
    return next(iter(_qualifier_values(feature, name)), default)


def distinct_qualifier_values(features, kind, name):
    return {
        value
        for feature in _filter_by_type(features, kind)
        for value in _qualifier_values(feature, name)
    }


def _flatten_feature(key, feature):
    qualifiers = sorted(feature.feature_qualifiers.items())
    qualifier_text = "\n".join(
        f"{name}={value}" for name, values in qualifiers for value in values
    )
    return *key, feature.feature_type, *_bounds(feature), qualifier_text


def region_files_to_features(data):
    return [_flatten_feature(key, feature) for key, feature in _keyed_features(data)]


stream_region_features = region_files_to_features


def region_parts_to_features(data):
    for part in part_files(data, "regions"):
        for member in part.body.split(REGION_MARKER)[1:]:
            path, _, body = member.partition("\n")
            if path.count("/") >= 2:
                for feature in parse_genbank_features(body):
                    yield _flatten_feature(
                        (*path.split("/")[-3:], feature.index), feature
                    )


def region_files_pack(data):
    for path, body in _region_files(data).items():
        if "\n" not in path and REGION_MARKER not in path and REGION_MARKER not in body:
            yield checksum_row(path, body)


def region_features_upsert(data):
    stored = stored_features_by_file(data)
    incoming = {
        file_key: rows for file_key, rows in _parse_region_files(data).items() if rows
    }
    for file_key, rows in (stored | incoming).items():
        outcome = (
            "kept"
            if file_key not in incoming
            else "replaced" if file_key in stored else "inserted"
        )
        total_length = sum(end - start for start, end in map(_bounds, rows))
        yield *file_key, outcome, len(rows), len(
            _filter_by_type(rows, "CDS")
        ), total_length


def region_features_changes(data):
    def serialize_feature(row):
        return repr(
            (row.feature_type, _bounds(row), sorted(row.feature_qualifiers.items()))
        )

    stored = stored_features_by_file(data)
    for file_key, rows in _parse_region_files(data).items():
        if rows:
            yield *file_key, *diff_row_sets(
                set(map(serialize_feature, stored[file_key])),
                set(map(serialize_feature, rows)),
            )


def feature_qualifier_values(data):
    for key, feature in _keyed_features(data):
        for name, values in feature.feature_qualifiers.items():
            yield from ((*key, name, *entry) for entry in enumerate(values))


def _parse_strand(location_prefix):
    complement_stack = []
    for i, char in enumerate(location_prefix):
        if char == "(":
            complement_stack.append(location_prefix[:i].endswith("complement"))
        elif char == ")":
            del complement_stack[-1:]
    return (-1) ** sum(complement_stack)


def feature_location_parts(data):
    for key, feature in _keyed_features(data):
        parts = feature.location.split(",")
        for index, part in enumerate(parts):
            if positions := parse_location_numbers(part):
                accession_match = re.search(ACCESSION_REGEX, part)
                bounds = (
                    positions[:1] * 2
                    if "^" in part
                    else (min(positions) - 1, max(positions))
                )
                operator_prefix = re.split("[0-9]", re.sub(ACCESSION_REGEX, "", part))[
                    0
                ]
                strand = _parse_strand(",".join([*parts[:index], operator_prefix]))
                is_partial = "<" in part or ">" in part
                yield *key, index, accession_match and accession_match[
                    1
                ], *bounds, strand, is_partial


def _gene_orders(data):
    strands = {row[:4]: row[-2] for row in reversed(list(feature_location_parts(data)))}
    for file_key, features in _parse_region_files(data).items():
        for table in group_by(features, attrgetter("table")).values():
            genes = []
            for gene in sorted(
                _filter_by_type(table, "CDS"), key=attrgetter("feature_start", "index")
            ):
                start, end = _bounds(gene)
                contained = [
                    f
                    for f in table
                    if start <= f.feature_start and f.feature_end <= end
                ]
                if domains := distinct_qualifier_values(
                    contained, "domain", "domain_id"
                ):
                    genes.append(
                        (domains, gene.index, strands[(*file_key, gene.index)])
                    )
            yield "/".join(file_key), genes


def cluster_synteny_blocks(data):
    for (path_a, genes_a), (path_b, genes_b) in itertools.permutations(
        _gene_orders(data), 2
    ):
        for direction, i, j in itertools.product(
            (1, -1), range(len(genes_a)), range(len(genes_b))
        ):
            oriented_b = genes_b[::direction]
            if path_a < path_b and not (
                i and j and genes_a[i - 1][0] == oriented_b[j - 1][0]
            ):
                block = list(
                    itertools.takewhile(
                        lambda p: p[0][0] == p[1][0], zip(genes_a[i:], oriented_b[j:])
                    )
                )
                n_oriented = sum(a[2] * b[2] == direction for a, b in block)
                if len(block) >= 3:
                    yield path_a, path_b, genes_a[i][1], oriented_b[j][
                        1
                    ], direction, len(block), n_oriented


def cds_nucleotide_extract(data):
    for key, feature in _keyed_features(data):
        if feature.feature_type == "CDS":
            yield *key, extract_location_sequence(
                re.sub("[<>]", "", feature.location), feature.dna
            )


def _format_feature_entry(feature):
    start, end = _bounds(feature)
    location = f"{end}^{start + 1}" if start == end else f"{start + 1}..{end}"
    text = f"     {feature.feature_type:15} {location}\n"
    for name in sorted(feature.feature_qualifiers):
        for value in _qualifier_values(feature, name):
            escaped = re.sub("[\r\n]", " ", value).replace('"', '""')
            text += " " * 21 + f'/{name}="{escaped}"\n'
    return start, -end, text


def features_genbank_write(data):
    for file_key, features in stored_features_by_file(data).items():
        table = "".join(
            text for _, _, text in sorted(map(_format_feature_entry, features))
        )
        header = f"LOCUS{' ' * 7}{file_key[2]}\nFEATURES{' ' * 13}Location/Qualifiers\n"
        yield *file_key, len(features), f"{header}{table}//\n"


def cluster_table_tsv_export(data):
    for file_key, features in stored_features_by_file(data).items():
        for (start, end), rows in group_by(
            _filter_by_type(features, "region"), _bounds
        ).items():
            products = sorted(distinct_qualifier_values(rows, "region", "product"))
            edge_flags = distinct_qualifier_values(rows, "region", "contig_edge")
            on_contig_edge = (
                True
                if "True" in edge_flags
                else False if "False" in edge_flags else None
            )
            n_cds = sum(start <= a and b <= end for a, b in _intervals(features, "CDS"))
            yield *file_key, start, end, (
                ";".join(products) if products else None
            ), on_contig_edge, n_cds


def cds_table_tsv_export(data):
    for file_key, features in stored_features_by_file(data).items():
        for gene in _filter_by_type(features, "CDS"):
            first_values = [
                _first_qualifier_value(gene, name)
                for name in ("locus_tag", "product", "translation")
            ]
            notes = _qualifier_values(gene, "note")
            yield *file_key, *_bounds(gene), *first_values, (
                "; ".join(notes) if notes else None
            )


def cds_proteins_fasta_export(data):
    for file_key, features in stored_features_by_file(data).items():
        proteins = {
            (
                _first_qualifier_value(
                    gene, "locus_tag", "cds_{}_{}".format(*_bounds(gene))
                ),
                translation,
            )
            for gene in _filter_by_type(features, "CDS")
            if (translation := _first_qualifier_value(gene, "translation"))
        }
        for record_id, (seq_id, translation) in enumerate(sorted(proteins)):
            yield "/".join(file_key), record_id, seq_id, translation, len(
                translation
            ), set(translation) <= PROTEIN_ALPHABET


def _covered_length(intervals):
    breakpoints = sorted({position for interval in intervals for position in interval})
    segments = itertools.pairwise(breakpoints)
    return sum(
        b - a for a, b in segments if any(start <= a < end for start, end in intervals)
    )


def genome_feature_census(data):
    group_key = attrgetter("dataset_name", "genome_name", "feature_type")
    for key, rows in group_by(data.region_features, group_key).items():
        file_intervals = [
            set(map(_bounds, group))
            for group in group_by(rows, lambda f: f.file_name).values()
        ]
        max_length = max(0, *(end - start for start, end in map(_bounds, rows)))
        yield *key, sum(map(len, file_intervals)), len(file_intervals), max_length, sum(
            map(_covered_length, file_intervals)
        )


def protocluster_genes(data):
    for file_key, features in stored_features_by_file(data).items():
        for start, end in _intervals(features, "protocluster"):
            genes = [
                (a, b, min(b, end) - max(a, start))
                for a, b in _intervals(features, "CDS")
            ]
            for rank, (a, b, overlap) in enumerate(
                (gene for gene in genes if gene[2] > 0), 1
            ):
                yield *file_key, start, end, a, b, overlap, start <= a and b <= end, rank


def cds_domain_architecture(data):
    for file_key, features in stored_features_by_file(data).items():
        domains = _filter_by_type(features, "domain")
        hits = sorted(
            {
                (*_bounds(f), value)
                for f in domains
                for value in _qualifier_values(f, "domain_id")
            }
        )
        for start, end in _intervals(features, "CDS"):
            cds_domains = [domain for a, b, domain in hits if start <= a and b <= end]
            yield *file_key, start, end, len(cds_domains), ">".join(cds_domains)


def dataset_product_summary(data):
    files = stored_features_by_file(data)
    products = {
        file_key: distinct_qualifier_values(rows, "region", "product")
        for file_key, rows in files.items()
    }
    by_dataset_product = group_by(
        ((k, p) for k in files for p in products[k]), lambda e: (e[0][0], e[1])
    )
    for (dataset, product), entries in by_dataset_product.items():
        n_hybrid = sum(len(products[file_key]) > 1 for file_key, _ in entries)
        n_genomes = len({file_key[1] for file_key, _ in entries})
        n_dataset_genomes = len(
            {file_key[1] for file_key in files if file_key[0] == dataset}
        )
        yield dataset, product, len(
            entries
        ), n_hybrid, n_genomes, n_genomes / n_dataset_genomes


def domain_sets(files):
    return {
        "/".join(file_key): distinct_qualifier_values(rows, "domain", "domain_id")
        for file_key, rows in files.items()
    }


def domain_cooccurrence(data):
    domain_lists = [
        sorted(domains)
        for domains in domain_sets(stored_features_by_file(data)).values()
        if domains
    ]
    domain_counts = Counter(domain for domains in domain_lists for domain in domains)
    pair_counts = Counter(
        pair for domains in domain_lists for pair in itertools.combinations(domains, 2)
    )
    for (a, b), n in pair_counts.items():
        if n >= 3:
            yield a, b, n, domain_counts[a], domain_counts[b], n * len(domain_lists) / (
                domain_counts[a] * domain_counts[b]
            )


def cluster_similar_pairs(data):
    cluster_domains = domain_sets(stored_features_by_file(data))
    for (a, b), n_shared in count_pairwise_overlaps(cluster_domains).items():
        n_union = len(cluster_domains[a] | cluster_domains[b])
        if 10 * n_shared >= 7 * n_union:
            yield a, b, n_shared, n_union, n_shared / n_union


def cluster_families(data):
    edges = [pair[:2] for pair in cluster_similar_pairs(data)]
    for family in connected_components(
        domain_sets(stored_features_by_file(data)), edges
    ):
        yield from ((cluster, family[0], len(family)) for cluster in family)


def approx_nearest_known_clusters(data):
    known_clusters = domain_sets(stored_features_by_file(data))
    for query, domains in domain_sets(_parse_region_files(data)).items():
        candidates = [
            (-len(domains & d) / len(domains | d), path)
            for path, d in known_clusters.items()
            if d
        ]
        for rank, (neg_jaccard, target) in enumerate(sorted(candidates)[:5], 1):
            if neg_jaccard <= -0.5:
                yield query, target, -neg_jaccard, rank
