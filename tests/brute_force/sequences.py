"""Brute-force reference queries for the read, read pair, contig and protein tables."""

import itertools
import math
import re
from collections import Counter, defaultdict
from string import ascii_letters

from tests.brute_force.text import group_by, join_scores, reverse_complement

ADAPTER = "CTGACCGTAGGTC"
DNA_ALPHABET = set("ACGTNacgtn")
PROTEIN_ALPHABET = set(ascii_letters + "*_")
ALPHABET_BY_TABLE = {
    "seq_reads": DNA_ALPHABET,
    "read_pairs": DNA_ALPHABET,
    "contigs": DNA_ALPHABET,
    "proteins": PROTEIN_ALPHABET,
}
# The standard genetic code: each amino acid is followed by a regex matching its codons.
CODON_PATTERNS = (
    "A GC. C TG[TC] D GA[TC] E GA[AG] F TT[TC] G GG. H CA[TC] I AT[TCA] K AA[AG] L CT.|TT[AG] "
    "M ATG N AA[TC] P CC. Q CA[AG] R CG.|AG[AG] S TC.|AG[TC] T AC. V GT. W TGG Y TA[TC]"
).split()
AMINO_ACID_BY_CODON = {
    codon: amino_acid
    for codon in map("".join, itertools.product("ACGT", repeat=3))
    for amino_acid, pattern in zip(CODON_PATTERNS[::2], CODON_PATTERNS[1::2])
    if re.fullmatch(pattern, codon)
}


def key_of(row):
    return row.file_path, row.record_id


def folder_of(path):
    return path.rpartition("/")[0]


def flat(read):
    scores = join_scores(read.quality_scores)
    return (
        *key_of(read),
        read.seq_id,
        read.description,
        read.sequence,
        read.length,
        scores,
    )


def safe_divide(numerator, denominator):
    return numerator / denominator if denominator else None


def failed_rules(row, letters=DNA_ALPHABET, mate=""):
    sequence = getattr(row, "sequence" + mate)
    length = getattr(row, "length" + mate)
    scores = getattr(row, "quality_scores" + mate, sequence)
    if None in (sequence, length, scores):
        return ["null"]
    checks = {
        "letters": set(sequence) <= letters,
        "length": len(sequence) == length,
        "scores": len(scores) == length,
    }
    return [rule for rule, passed in checks.items() if not passed]


def is_valid(row, letters=DNA_ALPHABET):
    mate_suffixes = ["", "_2"] if hasattr(row, "sequence_2") else [""]
    return not any(failed_rules(row, letters, mate) for mate in mate_suffixes)


def deduplicate_valid_rows(rows, letters=DNA_ALPHABET):
    return sorted(
        {key_of(row): row for row in rows if is_valid(row, letters)}.values(),
        key=key_of,
    )


def known_scores(read):
    return [score for score in read.quality_scores if score is not None]


def kmers(sequence, k):
    bases = sequence.upper()
    windows = (bases[i : i + k] for i in range(len(bases) - k + 1))
    return [min(kmer, reverse_complement(kmer)) for kmer in windows if "N" not in kmer]


def connected_components(nodes, edges):
    """Yield the sorted nodes of each connected component, using breadth-first search."""
    adjacency = defaultdict(set)
    unvisited = set(nodes)
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            component += adjacency[node] & unvisited
            unvisited -= adjacency[node]
        yield sorted(component)


def count_pairwise_overlaps(sets_by_key):
    """Return the intersection size for each pair of sets that share at least one element."""
    inverted_index = defaultdict(list)
    for key in sorted(sets_by_key):
        for item in sets_by_key[key]:
            inverted_index[item].append(key)
    return Counter(
        pair
        for keys in inverted_index.values()
        for pair in itertools.combinations(keys, 2)
    )


def reads_keep_valid(data):
    return [flat(read) for read in data.seq_reads if is_valid(read)]


def reads_keep_invalid(data):
    return [
        (*flat(read), failed_rules(read)[0])
        for read in data.seq_reads
        if failed_rules(read)
    ]


def _group_by_file(rows):
    return group_by(rows, lambda row: row.file_path).items()


def reads_qc_by_file(data):
    for path, reads in _group_by_file(data.seq_reads):
        failure_counts, n_valid = Counter(
            f for r in reads for f in failed_rules(r)
        ), sum(map(is_valid, reads))
        counts_by_rule = [
            failure_counts[rule] for rule in ("null", "letters", "length", "scores")
        ]
        yield path, len(reads), n_valid, len(reads) - n_valid, *counts_by_rule


stream_reads_qc_by_file = reads_qc_by_file


def sequence_tables_count_valid(data):
    for table, alphabet in ALPHABET_BY_TABLE.items():
        valid_flags = [is_valid(row, alphabet) for row in getattr(data, table)]
        yield table, valid_flags.count(True), valid_flags.count(False)


def reads_custom_type_validate(data):
    iupac_alphabet = set("ACGTRYKMSWBDHVNacgtrykmswbdhvn")
    for path, reads in _group_by_file(data.seq_reads):
        n_valid = sum(
            None not in read.quality_scores
            and sum(read.quality_scores) >= 25 * read.length
            for read in reads
            if is_valid(read, iupac_alphabet)
        )
        yield path, n_valid, len(reads) - n_valid


def read_pairs_validate(data):
    for pair in data.read_pairs:
        valid_flags = not failed_rules(pair), not failed_rules(pair, mate="_2")
        yield *key_of(pair), pair.seq_id, *valid_flags, all(valid_flags)


def _validate_sequences(rows, letters):
    for row in rows:
        invalid_positions = (
            pos for pos, char in enumerate(row.sequence or "", 1) if char not in letters
        )
        length_ok = row.sequence is not None and len(row.sequence) == row.length
        yield *key_of(row), row.seq_id, next(
            invalid_positions, None
        ), length_ok, is_valid(row, letters)


def proteins_validate(data):
    return _validate_sequences(data.proteins, PROTEIN_ALPHABET)


def contigs_validate(data):
    return _validate_sequences(data.contigs, DNA_ALPHABET)


def typed_tables_store_load(data):
    for table in ALPHABET_BY_TABLE:
        for path, rows in _group_by_file(getattr(data, table)):
            mates = [(vars(row), mate) for row in rows for mate in ("", "_2")]
            total_length = sum(
                len(row.get("sequence" + mate) or "") for row, mate in mates
            )
            scores = [
                s or 0
                for row, mate in mates
                for s in row.get("quality_scores" + mate) or []
            ]
            n_null = sum(row.sequence is None for row in rows)
            yield table, path, len(rows), n_null, total_length, sum(scores)


def typed_tables_load_guard(data):
    extra_columns = {"seq_reads": "quality_scores,"}
    extra_columns["read_pairs"] = "quality_scores,sequence_2,length_2,quality_scores_2,"
    for stored, requested in itertools.product(ALPHABET_BY_TABLE, ALPHABET_BY_TABLE):
        n_rows = len(getattr(data, stored)) if stored == requested else None
        columns = f"seq_id,description,sequence,length,{extra_columns.get(stored, '')}record_id,file_path"
        yield stored, requested, stored == requested, n_rows, columns


def staged_file_inventory(data):
    for path, rows in _group_by_file(data.seq_reads):
        record_ids = {row.record_id for row in rows}
        seq_ids = {row.seq_id for row in rows} - {None}
        yield path, len(rows), len(record_ids), len(rows) - len(record_ids), len(
            seq_ids
        )


def reads_fastq_export(data):
    for read in deduplicate_valid_rows(data.seq_reads):
        if read.sequence and read.seq_id is not None and " " not in read.seq_id:
            header = (
                f"{read.seq_id} {read.description}" if read.description else read.seq_id
            )
            if set(read.quality_scores) <= set(range(94)) and not set(header) & set(
                "\r\n"
            ):
                quality = "".join(chr(score + 33) for score in read.quality_scores)
                yield *key_of(read), f"@{header}\n{read.sequence}\n+\n{quality}\n"


def _gc_fraction(rows):
    base_counts = Counter("".join(row.sequence for row in rows).upper())
    return safe_divide(
        base_counts["G"] + base_counts["C"], base_counts.total() - base_counts["N"]
    )


def read_yield_by_run(data):
    groups = defaultdict(list)
    for read in deduplicate_valid_rows(data.seq_reads):
        for group_key in (
            ("file", read.file_path),
            ("run", folder_of(read.file_path)),
            ("total", ""),
        ):
            groups[group_key].append(read)
    for group_key, reads in groups.items():
        scores = [score for read in reads for score in known_scores(read)]
        quality_stats = safe_divide(
            sum(s >= 30 for s in scores), len(scores)
        ), safe_divide(sum(scores), len(scores))
        yield *group_key, len(reads), sum(read.length for read in reads), _gc_fraction(
            reads
        ), *quality_stats


def read_quality_by_position(data):
    calls_by_position = defaultdict(list)
    for read in deduplicate_valid_rows(data.seq_reads):
        for pos, base_call in enumerate(
            zip(read.sequence.upper(), read.quality_scores), 1
        ):
            calls_by_position[folder_of(read.file_path), pos].append(base_call)
    for key, base_calls in calls_by_position.items():
        base_counts = Counter(base for base, _ in base_calls)
        scores = sorted(score for _, score in base_calls if score is not None)
        ranks = [math.ceil(len(scores) * n / 4) for n in (1, 2, 3)]
        quartiles = [scores[rank - 1] if scores else None for rank in ranks]
        counts = [base_counts[base] for base in "ACGTN"]
        yield *key, len(base_calls), *counts, safe_divide(
            sum(scores), len(scores)
        ), *quartiles


def trimmed(read):
    """Return a read's start offset and remaining scores after adapter and quality trimming."""
    scores = [score or 0 for score in read.quality_scores]
    start = 0
    end = len(read.sequence.upper().partition(ADAPTER)[0])
    while start < end and scores[start] < 20:
        start += 1
    while start < end and scores[end - 1] < 20:
        end -= 1
    return start, scores[start:end]


def read_adapter_quality_trim(data):
    for read in deduplicate_valid_rows(data.seq_reads):
        start, scores = trimmed(read)
        if len(scores) >= 30:
            trimmed_fields = (
                read.sequence[start : start + len(scores)],
                len(scores),
                join_scores(scores),
            )
            yield *key_of(
                read
            ), ADAPTER in read.sequence.upper(), start, *trimmed_fields


def read_duplicates_mark(data):
    duplicate_groups = group_by(
        deduplicate_valid_rows(data.seq_reads),
        lambda r: (r.file_path, r.sequence.upper()),
    )
    for reads in duplicate_groups.values():
        best_read = max(reads, key=lambda read: sum(known_scores(read)))
        for read in reads:
            yield *key_of(read), best_read.record_id, len(reads), read is not best_read


def _merge_pair(pair):
    r1 = list(zip(pair.sequence.upper(), pair.quality_scores))
    r2 = list(
        zip(reverse_complement(pair.sequence_2.upper()), pair.quality_scores_2[::-1])
    )
    for overlap in range(min(len(r1), len(r2)), 19, -1):
        aligned_calls = list(zip(r1[-overlap:], r2))
        n_mismatches = sum(a != b or a == "N" for (a, _), (b, _) in aligned_calls)
        if n_mismatches * 10 <= overlap:
            consensus = [
                max(calls, key=lambda call: call[1] or 0) for calls in aligned_calls
            ]
            return (
                overlap,
                n_mismatches,
                "".join(base for base, _ in r1[:-overlap] + consensus + r2[overlap:]),
            )
    return None, None, None


def read_pair_overlap_merge(data):
    return [
        (*key_of(pair), *_merge_pair(pair))
        for pair in deduplicate_valid_rows(data.read_pairs)
    ]


def kmer_counts(reads):
    return Counter(kmer for read in reads for kmer in kmers(read.sequence, 21))


def read_kmer_spectrum(data):
    return Counter(kmer_counts(deduplicate_valid_rows(data.seq_reads)).values()).items()


def _build_inverted_index(rows):
    kmer_index = defaultdict(list)
    for row in deduplicate_valid_rows(rows):
        for kmer in set(kmers(row.sequence, 31)):
            kmer_index[kmer].append(key_of(row))
    return kmer_index


def read_contig_assignment(data):
    kmer_index = _build_inverted_index(data.contigs)
    for read in deduplicate_valid_rows(data.seq_reads):
        scores = Counter(
            key for kmer in set(kmers(read.sequence, 31)) for key in kmer_index[kmer]
        )
        max_score = max(scores.values(), default=0)
        best_contigs = [
            contig for contig, score in scores.items() if score == max_score
        ]
        yield *key_of(read), *min(best_contigs, default=(None, None)), max_score, len(
            best_contigs
        )


def contig_read_depth(data):
    reads = [
        read.sequence.upper()
        for read in deduplicate_valid_rows(data.seq_reads)
        if read.length >= 31
    ]
    strands = [
        s for read in reads if "N" not in read for s in {read, reverse_complement(read)}
    ]
    by_prefix = group_by(strands, lambda strand: strand[:31])
    for contig in deduplicate_valid_rows(data.contigs):
        seq = contig.sequence.upper()
        alignments = [
            range(pos, pos + len(strand))
            for pos in range(len(seq))
            for strand in by_prefix.get(seq[pos : pos + 31], ())
            if seq.startswith(strand, pos)
        ]
        depth = safe_divide(sum(map(len, alignments)), len(seq)) or 0.0
        yield *key_of(contig), len(alignments), len(set().union(*alignments)), depth


def read_clusters(data):
    read_groups = (
        reads
        for reads in _build_inverted_index(data.seq_reads).values()
        if len(reads) <= 50
    )
    edges = (edge for reads in read_groups for edge in itertools.pairwise(reads))
    for cluster in connected_components(
        map(key_of, deduplicate_valid_rows(data.seq_reads)), edges
    ):
        yield from ((*read_key, *cluster[0], len(cluster)) for read_key in cluster)


def assembly_stats(data):
    for path, contigs in _group_by_file(
        contig for contig in deduplicate_valid_rows(data.contigs) if contig.length
    ):
        lengths = sorted((contig.length for contig in contigs), reverse=True)
        total_length = sum(lengths)
        l50 = next(
            n for n in itertools.count(1) if 2 * sum(lengths[:n]) >= total_length
        )
        n_gaps = sum(len(re.findall("[Nn]+", contig.sequence)) for contig in contigs)
        max_length, n50 = lengths[0], lengths[l50 - 1]
        yield path, len(lengths), total_length, max_length, n50, l50, _gc_fraction(
            contigs
        ), n_gaps


def _find_orfs(letters):
    for frame in range(3):
        protein = ""
        for pos in range(frame, len(letters) - 2, 3):
            codon = letters[pos : pos + 3]
            if codon in ("TAA", "TAG", "TGA"):
                if len(protein) >= 60:
                    yield pos - 3 * len(protein), pos + 3, protein
                protein = ""
            elif protein or codon == "ATG":
                protein += AMINO_ACID_BY_CODON.get(codon, "X")


def contig_open_reading_frames(data):
    for contig in deduplicate_valid_rows(data.contigs):
        seq = contig.sequence.upper()
        for orf in _find_orfs(seq):
            yield *key_of(contig), 1, *orf
        for start, end, protein in _find_orfs(reverse_complement(seq)):
            yield *key_of(contig), -1, len(seq) - end, len(seq) - start, protein


def _group_by_residues(data):
    return group_by(
        deduplicate_valid_rows(data.proteins, PROTEIN_ALPHABET),
        lambda row: row.sequence.upper().rstrip("*"),
    )


def protein_nonredundant_catalog(data):
    for residues, proteins in _group_by_residues(data).items():
        if residues:
            paths = {protein.file_path for protein in proteins}
            yield residues, len(proteins), len(paths), *key_of(proteins[0]), proteins[
                0
            ].seq_id


def protein_families(data):
    by_residues = _group_by_residues(data)
    kmer_sets = {
        seq: {seq[i : i + 8] for i in range(len(seq) - 7)} for seq in by_residues
    }
    overlap_counts = count_pairwise_overlaps(kmer_sets)
    edges = [
        (a, b)
        for (a, b), n in overlap_counts.items()
        if 2 * n >= len(kmer_sets[a] | kmer_sets[b])
    ]
    for family in connected_components(kmer_sets, edges):
        keys = sorted(
            key_of(protein) for residues in family for protein in by_residues[residues]
        )
        n_files = len({path for path, _ in keys})
        yield from ((*key, *keys[0], len(keys), n_files) for key in keys)
