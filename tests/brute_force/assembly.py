"""Brute-force reference queries for read error correction, assembly and variant calling."""

from collections import Counter, defaultdict

from tests.brute_force.sequences import key_of, kmers, deduplicate_valid_rows
from tests.brute_force.text import reverse_complement


def _count_kmers(reads, k):
    return Counter(kmer for read in reads for kmer in kmers(read.sequence, k))


def read_error_correct(data):
    reads = deduplicate_valid_rows(data.seq_reads)
    frequent_kmers = {kmer for kmer, n in _count_kmers(reads, 21).items() if n >= 3}
    trusted_kmers = frequent_kmers | set(map(reverse_complement, frequent_kmers))

    def check_covering_kmers(seq, pos):
        starts = range(max(pos - 20, 0), min(pos, len(seq) - 21) + 1)
        return (seq[i : i + 21] in trusted_kmers for i in starts)

    for read in reads:
        seq = read.sequence.upper()
        suspect_positions = [
            i
            for i in range(len(seq))
            if len(seq) >= 21 and not any(check_covering_kmers(seq, i))
        ]
        corrections = {}
        for i in suspect_positions:
            candidates = [
                b
                for b in "ACGT"
                if all(check_covering_kmers(seq[:i] + b + seq[i + 1 :], i))
            ]
            if len(candidates) == 1:
                corrections[i] = candidates[0]
        corrected = "".join(corrections.get(i, base) for i, base in enumerate(seq))
        yield *key_of(read), corrected, len(suspect_positions), len(corrections)


def read_unitig_assembly(data, k=31):
    solid_kmers = {
        kmer: n
        for kmer, n in _count_kmers(deduplicate_valid_rows(data.seq_reads), k).items()
        if n >= 2
    }
    solid_kmers |= {reverse_complement(kmer): n for kmer, n in solid_kmers.items()}
    successor = {}
    for node in solid_kmers:
        out_nodes = [
            node[1:] + base for base in "ACGT" if node[1:] + base in solid_kmers
        ]
        in_nodes = [
            base + node[1:] for base in "ACGT" if base + node[1:] in solid_kmers
        ]
        if len(out_nodes) == len(in_nodes) == 1 and out_nodes[0] not in (
            node,
            reverse_complement(node),
        ):
            successor[node] = out_nodes[0]
    linked_kmers = set(successor.values())
    visited = set()
    unitigs = set()
    for start in sorted(solid_kmers, key=linked_kmers.__contains__):
        chain, kmer = [], start
        while kmer and kmer not in visited:
            visited.add(kmer)
            chain.append(kmer)
            kmer = successor.get(kmer)
        if chain:
            rotations = [
                chain[i:] + chain[:i] for i in range(len(chain) if kmer else 1)
            ]
            sequences = [
                rotation[0] + "".join(node[-1] for node in rotation[1:])
                for rotation in rotations
            ]
            canonical = min(*sequences, *map(reverse_complement, sequences))
            unitigs.add(
                (
                    canonical,
                    len(canonical),
                    sum(map(solid_kmers.get, chain)),
                    bool(kmer),
                )
            )
    return unitigs


def contig_variant_calls(data):
    contigs = {
        key_of(contig): contig.sequence.upper()
        for contig in deduplicate_valid_rows(data.contigs)
    }
    seed_index = defaultdict(list)
    pileups = defaultdict(Counter)
    for key, seq in contigs.items():
        for pos in range(len(seq)):
            seed_index[seq[pos : pos + 10]].append((key, pos))
    for read in (
        read for read in deduplicate_valid_rows(data.seq_reads) if read.length >= 50
    ):
        forward = read.sequence.upper()
        scores = read.quality_scores
        for seq, strand_scores in (
            (forward, scores),
            (reverse_complement(forward), scores[::-1]),
        ):
            offsets = range(len(seq) - 9)
            for key, start in {
                (c, pos - i) for i in offsets for c, pos in seed_index[seq[i : i + 10]]
            }:
                reference = contigs[key][start : start + len(seq)]
                n_mismatches = sum(a != b or a == "N" for a, b in zip(seq, reference))
                if (
                    start >= 0
                    and len(reference) == len(seq)
                    and 100 * n_mismatches <= 3 * len(seq)
                ):
                    for pos, (base, score) in enumerate(zip(seq, strand_scores), start):
                        pileups[key, pos][base] += base != "N" and (score or 0) >= 20
    for (key, pos), pileup in pileups.items():
        for base, n in pileup.items():
            if (
                contigs[key][pos] not in ("N", base)
                and n >= 3
                and 5 * n >= pileup.total()
            ):
                yield *key, pos, contigs[key][pos], base, n, pileup.total()
