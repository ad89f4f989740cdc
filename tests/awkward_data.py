"""Generators for a small test dataset that consists mostly of edge cases.

All data, including the deliberately corrupted files, is synthetic.
"""

import random
import textwrap
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.brute_force.text import REGION_MARKER, SEQUENCE_MARKER, reverse_complement

_TEXT = pa.string()
_LONG = pa.int64()
_TIME = pa.timestamp("us")
_SCORES = pa.list_(pa.int8())
_SEQUENCE_FIELDS = {
    "seq_id": _TEXT,
    "description": _TEXT,
    "sequence": _TEXT,
    "length": _LONG,
}
_LINEAGE_FIELDS = {"record_id": _LONG, "file_path": _TEXT}
_INCOMING_FILE_FIELDS = {"file_path": _TEXT, "modified_at": _TIME, "body": _TEXT}
_BLOCK_FIELDS = {"file_path": _TEXT, "block_no": _LONG, "body": _TEXT}
_SECOND_MATE_FIELDS = {
    "sequence_2": _TEXT,
    "length_2": _LONG,
    "quality_scores_2": _SCORES,
}
SCHEMAS = {
    "fastq_files": _INCOMING_FILE_FIELDS,
    **dict.fromkeys(
        ["fastq_blocks", "fastq_mate_blocks", "fasta_blocks"], _BLOCK_FIELDS
    ),
    "archive_files": {"file_path": _TEXT, "kind": _TEXT, "body": _TEXT},
    "region_files": _INCOMING_FILE_FIELDS,
    "genome_files": {
        "file_path": _TEXT,
        "size_bytes": _LONG,
        "modified_at": _TIME,
        "body": _TEXT,
    },
    "seq_reads": {**_SEQUENCE_FIELDS, "quality_scores": _SCORES, **_LINEAGE_FIELDS},
    "read_pairs": {
        **_SEQUENCE_FIELDS,
        "quality_scores": _SCORES,
        **_SECOND_MATE_FIELDS,
        **_LINEAGE_FIELDS,
    },
    "contigs": {**_SEQUENCE_FIELDS, **_LINEAGE_FIELDS},
    "proteins": {**_SEQUENCE_FIELDS, **_LINEAGE_FIELDS},
    "region_features": {
        **dict.fromkeys(
            ["dataset_name", "genome_name", "file_name", "feature_type"], _TEXT
        ),
        "feature_qualifiers": pa.map_(_TEXT, pa.list_(_TEXT)),
        "feature_start": _LONG,
        "feature_end": _LONG,
    },
    "annotation_runs": {
        **dict.fromkeys(["run_id", "batch_id"], _LONG),
        **dict.fromkeys(["input_path", "extra_params"], _TEXT),
        **dict.fromkeys(["started_at", "finished_at"], _TIME),
        "exit_code": pa.int32(),
        "logged_at": _TIME,
    },
    "ingest_requests": {
        "request_id": _LONG,
        "run_dir": _TEXT,
        "file_path": _TEXT,
        "requested_at": _TIME,
    },
}

START_TIME = datetime(2025, 3, 9)
ADAPTER = "CTGACCGTAGGTCAATCGTGCAAC"
# The last two paths sort in opposite orders in UTF-8 and UTF-16.
READ_FILES = [
    "run/a.fq",
    "run/A.fq",
    "run/deep/b.fq",
    "top.fq",
    "é/～.fq",
    "é/\U0001f9ec.fq",
]
EDGE_CASE_TEXTS = ["", " x ", 'a"b', "a\tb", "a\\tb\\", "\\N", "l1\nl2", "l1\r\nl2"]
EDGE_CASE_TEXTS += ["é🧬", "#", "\0", '""']
LOCATIONS = """
    3..20 7 7^8 <1..>30 complement(3..20) join(1..5,9..12) order(9..12,1..5) 20..3 0..4 5..900
    complement(join(1..5,complement(9..12),20..22))
    join(complement(order(1..3,7)),complement(8..9),4)
    join(1..5,ZZ9.1:6..30) complement(X_1:2..3) complement(7^8) join() unknown ?..? join(1..5,,7)
    complement(1..5,7..9) 1..5,7..9 join(1..5 join(1..5)) join(1),join(2) bond(3,9) (4..9) 1..2..3
    1.5 007..010 complement(complement(2..9)) AB1: join(a,complement(b),5..6) 3..<8>
""".split()


def write_dataset(folder: Path, rows_by_table: dict[str, list[tuple]]) -> None:
    """Write every table as Parquet; tables missing from ``rows_by_table`` are written empty."""
    for name, columns in SCHEMAS.items():
        records = [
            dict(zip(columns, row, strict=True)) for row in rows_by_table.get(name, [])
        ]
        table = pa.Table.from_pylist(records, pa.schema(columns))
        pq.write_table(table, folder / f"{name}.parquet")


def tables(seed: int) -> dict[str, list[tuple]]:
    """Generate the rows of every table, keyed by table name."""
    rng = random.Random(seed)
    genomes = [dna(rng, size) for size in (1500, 900, 400)]
    genomes.append("ATG" + "GCT" * 58 + "TAAATG" + "GCN" * 59 + "TGA" + "AT" * 60)
    rows_by_table = {
        "fastq_files": _make_fastq_files(rng),
        "fastq_blocks": _make_fastq_blocks(rng),
        "archive_files": _make_archive_files(rng),
        "region_files": _make_region_files(rng),
        "genome_files": _make_genome_files(rng),
        "seq_reads": _with_lineage(
            rng, [_make_read(rng, _sample_fragment(rng, genomes)) for _ in range(500)]
        ),
        "read_pairs": _with_lineage(rng, [_make_read_pair(rng) for _ in range(400)]),
        "contigs": _make_contigs(rng, genomes),
        "proteins": _make_proteins(rng),
        "region_features": _make_region_features(rng),
        "annotation_runs": _make_annotation_runs(rng),
        "ingest_requests": _make_ingest_requests(rng),
        "fastq_mate_blocks": _make_mate_blocks(rng),
        "fasta_blocks": _make_fasta_blocks(rng),
    }
    rows_by_table["seq_reads"] += _make_high_coverage_reads(rng, genomes[0])
    return rows_by_table


def dna(rng: random.Random, size: int, alphabet: str = "ACGT") -> str:
    return "".join(rng.choices(alphabet, k=size))


def mutate_sequence(
    rng: random.Random, sequence: str, rate: float, alphabet: str = "ACGTN"
) -> str:
    return "".join(
        rng.choice(alphabet) if rng.random() < rate else char for char in sequence
    )


def _shuffle_with_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    return rng.sample(rows, len(rows))


def _corrupt_text(rng, lines):
    text = rng.choice(["\n", "\n", "\r\n"]).join([*lines, ""])
    return text[: len(text) - rng.choice([0, 0, 0, 1, 2, 9])]


def make_fastq_text(rng: random.Random, n_records: int) -> str:
    """Generate short FASTQ records with '@' and '+' wherever a parser could misread them."""
    lines = []
    for _ in range(n_records):
        size = rng.choice([0, 1, 2, 2, 3, 3, 8, 70])
        header = "@" + rng.choice(
            ["r1", "r2/1", "r2/2", "r3/1/2", "@r", "", "r\t4", "é🧬"]
        )
        record = [
            header + rng.choice(["", "", " a b", " ", "  x"]),
            dna(rng, size, rng.choice(["ACGT", "ACGT", "acgtN", "AC@é "])),
            rng.choice(["+", "+", "+r"]),
            dna(rng, size, rng.choice(["@+I", "@h", "!~5", "@", "I5 é"])),
        ]
        if rng.random() < 0.15:
            del record[rng.randrange(4)]
        if rng.random() < 0.15:
            record.insert(
                rng.randrange(5), rng.choice(["", "", "@", "+", "@@", "x\r", " "])
            )
        lines += record
    return _corrupt_text(rng, lines)


def _make_fastq_files(rng):
    names = [
        f"in/s{n}_R{mate}.{ext}"
        for n in range(5)
        for mate in "12"
        for ext in ("fq", "fastq")
    ]
    names = rng.sample(names, 14) + [
        "in/x y+%41.fq",
        "in/x_R1.FQ",
        "_R2.fq",
        "",
        "a\nb",
        "top.fq",
    ]
    files = {name: make_fastq_text(rng, 25) for name in names}
    files |= {
        "in/null_R1.fq": None,
        "in/null_R2.fq": "@a\nAC\n+\nII",
        "in/empty_R2.fq": "",
        "in/empty_R1.fq": "@a\nAC\n+\n@K\n@b\nA\n+\n \n",
        "in/lone_R1.fq": "@a\nAC\n+\n@J\n",
        "in/blank.fq": "\n\n@a\nA\n+\n\nrest\n\n",
        "in/edge.fq": f"@{'x' * 49}\n@{'y' * 50}\n@",
        "in/marked.fq": "@a >>>>>file_path:b\nA\n+\nI\n",
    }
    rows = [
        (path, START_TIME - timedelta(days=len(path)), body)
        for path, body in files.items()
    ]
    return _shuffle_with_duplicates(rng, rows)


def split_into_blocks(
    rng: random.Random, path: str, text: str, max_size: int
) -> list[tuple]:
    """Split ``text`` into randomly sized blocks of at most ``max_size`` characters."""
    blocks, offset = [], 0
    while offset < len(text) or not blocks:
        size = rng.randint(0, max_size)
        blocks.append((path, len(blocks), text[offset : offset + size]))
        offset += size
    return blocks


def _make_fastq_blocks(rng):
    files = {f"big/{n}.fq": make_fastq_text(rng, 200) for n in range(3)}
    files["big/long.fq"] = f"@a\n{dna(rng, 1500)}\n+\n@{'I' * 1499}\n" * 3
    files["big/empty.fq"] = ""
    return _shuffle_with_duplicates(
        rng, [b for item in files.items() for b in split_into_blocks(rng, *item, 5)]
    )


def _make_mate_blocks(rng):
    inserts = [dna(rng, 45) for _ in range(3)] + [
        dna(rng, n) + ADAPTER for n in (10, 35)
    ]

    def make_mate_text(quality_chars):
        text = make_fastq_text(rng, 10) + "\n" if "!" in quality_chars else ""
        for _ in range(150):
            sequence = rng.choice([*inserts, inserts[0].lower(), "AXC"])
            quality = dna(
                rng, len(sequence), rng.choice([quality_chars, quality_chars[0]])
            )
            seq_id = f"p{rng.randrange(40)}" + rng.choice(["", "/1", "/2"])
            text += f"@{seq_id}\n{sequence}\n+\n{quality}\n"
        return text

    quality_chars_by_file = {
        "s_R1.fq": "II5!",
        "s_R1.fastq": "hhT@",
        "s_R2.fq": "hhS@",
        "t_R2.fq": "I",
        "x.fq": "K",
    }
    files = {
        f"big/{name}": make_mate_text(chars)
        for name, chars in quality_chars_by_file.items()
    }
    files |= {
        "big/late_R1.fq": make_mate_text("h") + "@z\nA\n+\n?\n",
        "big/late_R2.fq": make_mate_text("J@"),
    }
    files |= {"big/t_R1.fq": "", "big/junk_R1.fq": "no record"}
    return _shuffle_with_duplicates(
        rng, [b for item in files.items() for b in split_into_blocks(rng, *item, 30)]
    )


def _make_fasta_blocks(rng):
    lines = [">a b  c", ">", ">>x > y", "ACGT", "ac gé", "", "; note", dna(rng, 70)]
    files = {
        f"big/{n}.fna": _corrupt_text(rng, rng.choices(lines, k=300)) for n in range(3)
    }
    files["big/long.fa"] = f">{'h' * 900}\r\n{dna(rng, 3000)}\r\n>next\r\nA"
    files |= {"big/empty.fa": "", "big/headless.fa": "ACGT\n" * 300}
    return _shuffle_with_duplicates(
        rng, [b for item in files.items() for b in split_into_blocks(rng, *item, 5)]
    )


def _make_high_coverage_reads(rng, genome):
    """Generate reads from a strain with variants and errors, circular sequences and a hairpin."""
    strain = mutate_sequence(rng, genome[:400], 0.015, "ACGT")
    stem = dna(rng, 40)
    sequences = [
        mutate_sequence(rng, strain[start : start + 100], 0.01)
        for start in range(0, 330, 5)
    ]
    sequences += [dna(rng, 50) * 3, "ACG" * 25, *[stem + reverse_complement(stem)] * 2]
    sequences = [
        rng.choice([sequence, reverse_complement(sequence)]) for sequence in sequences
    ]
    scores = [40, 30, 20, 19, None]
    return [
        (
            "deep",
            "",
            sequence,
            len(sequence),
            rng.choices(scores, k=len(sequence)),
            n,
            "deep.fq",
        )
        for n, sequence in enumerate(sequences)
    ]


def _make_archive_files(rng):
    texts = [make_fastq_text(rng, 6) for _ in range(6)]
    members = [
        f"m/{n}.fq\n{text[: rng.choice([None, 30])]}\n" for n, text in enumerate(texts)
    ] * 2
    members += [f"m/{n}.fq\n{text}\n" for n, text in enumerate(texts[:3])]
    members += [f"m/tie.fq\n@r\nA\n+\n{score}\n\n" for score in "GEFDH"]
    members += ["m/worse.fq\n@r\nA\n+\nI\n", "m/worse.fq\nlonger, but not FASTQ\n"]
    members += [
        "m/empty.fq\n\n",
        "m/no_text.fq\n",
        "\n@r\nA\n+\nI\n\n",
        "",
        "m/raw\n@r\nA\n+\nI",
    ]
    regions = [
        f"{path}\n{make_genbank_text(rng)}\n"
        for path in ["x/d/g/f", "d/g/f", "g/f", "", "//"]
    ]
    regions += [
        regions[0],
        "d/g/no_line_end",
        "d/g/cr\nFEATURES\r\n     gene 1\r\n      /a=b\r\n",
    ]
    rng.shuffle(members)
    rows = [
        (
            f"a/part-{n}",
            "fastq",
            SEQUENCE_MARKER.join(["lead\n@r\nA\n+\nI\n", *members[n::9]]),
        )
        for n in range(9)
    ]
    return rows + [
        (
            "r/part-0",
            "regions",
            REGION_MARKER.join(["d/g/lead\nFEATURES\n     x 1\n", *regions]),
        ),
        ("a/part-null", "fastq", None),
        ("part-a/tmp-part-0", "fastq", f"{SEQUENCE_MARKER}m/left.fq\n@r\nA\n+\nI\n\n"),
        ("b/part-0", "other", f"{SEQUENCE_MARKER}m/other.fq\n@r\nA\n+\nI\n\n"),
    ]


def _sample_domains(rng):
    family = rng.randrange(6)
    pool = ["common", *(f"D{family * 3 + offset}" for offset in range(9))]
    return [domain for domain in pool if rng.random() < 0.85]


def make_genbank_text(rng: random.Random) -> str:
    """Generate one or two GenBank records with line-wrapped locations and edge-case qualifiers."""
    qualifiers = [
        ['/note="one', "/two  ", "", 'three"'],
        ['/note="say ""hi"""'],
        ['/translation="MK L', 'VV*"'],
        ["/pseudo"],
        ["/n=1=2", "more"],
        ['/Note="é🧬" tail'],
        ['/a="'],
        ['/a=""'],
        ['/a=x""y"'],
        ["/", "=v"],
        ["/tab=\t"],
    ]
    lines = []
    for _ in range(rng.choice([1, 1, 2])):
        lines += [rng.choice(["LOCUS   c1  40 bp", "LOCUS", "LOCUSX y"])]
        lines += rng.choice([[], ["DEFINITION  a  b ", "     c", " "], ["DEFINITION"]])
        lines += ["FEATURES             Location/Qualifiers", "       stray 4..5"]
        for location in rng.sample(LOCATIONS, 12):
            feature_type = rng.choice(["CDS", "CDS", "gene", "5'UTR"])
            wrap_at = rng.choice([0, 7, 99, 99])
            lines += [
                f"     {feature_type:16}{location[:wrap_at]}",
                *textwrap.wrap(" " * 21 + location[wrap_at:], 99),
            ]
            sampled_qualifiers = rng.sample(qualifiers, rng.randrange(4))
            lines += [
                " " * 21 + line
                for qualifier in sampled_qualifiers
                for line in qualifier
            ]
        for domain in _sample_domains(rng):
            lines += ["     domain 1..9", f'  /domain_id="{domain}"']
        lines += rng.choice([[], [], [], ["BASE COUNT 4"], ["\tgene 1..2"]])
        lines += [
            "ORIGIN  x",
            f"        1 {dna(rng, 20, 'acgt')} {dna(rng, 20, 'acgtnRß-')}",
        ]
        lines += rng.choice([["//"], ["//"], []])
    return _corrupt_text(rng, lines)


def _make_region_files(rng):
    paths = [f"d/g{n}/c.region001.gbk" for n in range(14)]
    paths += [
        "d/c.region1.gbk",
        "x/d/g/c.region1.gbk",
        "d/g/c.region1.GBK",
        "//.region.gbk",
    ]
    files = {path: make_genbank_text(rng) for path in paths}
    files |= {"d/g20/c.region001.gbk": None, "d/g21/c.region001.gbk": ""}
    return [(path, START_TIME, body) for path, body in files.items()]


def _make_genome_files(rng):
    def make_fasta_text():
        choices = [
            ">a b  c",
            ">",
            "> x",
            ">>a",
            "ACGT",
            "ac gé",
            "",
            "MK*",
            dna(rng, 70),
        ]
        return _corrupt_text(rng, rng.choices(choices, k=15))

    names = "in/a.fa in/a.faa in/a.v2.fasta in/a.FA in/.b.fa in/fa in.fa/x in/a/y.fa top.fa".split()
    files = {
        name: make_fasta_text()
        for name in [*names, "in/c d.faa", "in/e.fa ", "../up.fa"]
    }
    files |= {
        f"gb/{n}.{ext}": make_genbank_text(rng)
        for n in range(4)
        for ext in ("gb", "gbk", "gbff")
    }
    files |= {"in/null.fa": None, "in/empty.fa": ""}
    files |= {
        "same/a.fa": ">1\nACGT\n>2\nGG\n",
        "same/b.fasta": ">x\ngg\n>empty\n>y\nAC\nGT\n>again\nGG",
        "same/c.gb": "LOCUS 1\nORIGIN\n 1 acgt\n//\nLOCUS 2\nORIGIN\n 1 gg\n//\n",
        "same/fewer.fa": ">1\nACGT\n",
    }
    modified_at = START_TIME + timedelta(hours=2)
    return [(path, len(body or ""), modified_at, body) for path, body in files.items()]


def _sample_fragment(rng, genomes):
    genome = rng.choice(genomes)
    start = rng.randrange(0, len(genome), 10)
    size = rng.choice([20, 21, 31, 50, 90])
    fragment = mutate_sequence(
        rng, genome[start : start + size], rng.choice([0, 0, 0.03])
    )
    edge_cases = [
        fragment + ADAPTER,
        ADAPTER + "G" * 30,
        ADAPTER + "G" * 30,
        "",
        fragment.lower(),
    ]
    return rng.choice(
        [
            fragment,
            fragment,
            reverse_complement(fragment),
            reverse_complement(fragment),
            *edge_cases,
        ]
    )


def _make_sequence(rng, sequence):
    if rng.random() < 0.1:
        sequence = rng.choice([None, sequence + "\n", " " + sequence, sequence + "🧬-"])
    size = len(sequence or "")
    return sequence, rng.choice([None, size + 1, -1]) if rng.random() < 0.06 else size


def _make_read(rng, sequence):
    sequence, length = _make_sequence(rng, sequence)
    score_pool = rng.choice(
        [[40, 30, 25, 20, 19]] * 4 + [[35, 35, None], [None], [93, 0], [127, -128]]
    )
    scores = rng.choices(score_pool, k=len(sequence or ""))
    return (
        sequence,
        length,
        rng.choice([None, [], scores + [1]]) if rng.random() < 0.06 else scores,
    )


def _make_read_pair(rng):
    fragment = dna(
        rng, rng.choice([0, 19, 20, 45, 70, 81, 130]), rng.choice(["ACGT"] * 5 + ["A"])
    )
    mate_1 = mutate_sequence(rng, fragment[: rng.choice([40, 60])], 0.06)
    mate_2 = reverse_complement(fragment)[: rng.choice([40, 60])]
    return *_make_read(rng, mate_1), *_make_read(
        rng, rng.choice([mate_2, mate_2.lower()])
    )


def _with_lineage(rng, records, descriptions=(None, "", "x y", "x y", "é\t", "a\rb")):
    ids = ["r1", "r2", "r3", "", "@é", None, "a b", "a\n"]
    rows = [
        (
            rng.choice(ids),
            rng.choice(descriptions),
            *record,
            (n - 5) * 7**11,
            rng.choice(READ_FILES),
        )
        for n, record in enumerate(records)
    ]
    return _shuffle_with_duplicates(rng, rows)


def _make_contigs(rng, genomes):
    descriptions = [
        None,
        "taxon=",
        "xtaxon=a",
        "taxon= taxon=b",
        "TAXON=a",
        "c taxon=é\tx y",
    ]
    short_contigs = [
        "",
        "N",
        "nNAnN",
        "ACG",
        *(dna(rng, size, "ACGTNacgtn") for size in [9, 30] * 8),
    ]
    rows = _with_lineage(
        rng,
        [_make_sequence(rng, sequence) for sequence in short_contigs * 2],
        descriptions,
    )
    for strain, rate in enumerate([0, 0, 0.004, 0.01, 0.2]):
        for record_id, genome in enumerate(genomes):
            sequence = mutate_sequence(rng, genome, rate)
            sequence = reverse_complement(sequence).lower() if strain == 2 else sequence
            rows.append(
                ("c", "", sequence, len(sequence), record_id, f"asm/{strain}.fa")
            )
    for record_id in range(40):
        taxon, alphabet = rng.choice([("at", "AATTCG"), ("gc", "GGCCAT")])
        rows.append(
            (
                "c",
                f"x taxon={taxon}",
                dna(rng, 200, alphabet),
                200,
                record_id,
                "asm/taxa.fa",
            )
        )
    return rows + [
        ("c", "", "NNNN", 4, 0, "asm/unknown.fa"),
        ("c", "", "", 0, 0, "asm/empty.fa"),
    ]


def _make_proteins(rng):
    amino_acids = "ACDEFGHIKLMNPQRSTVWY"
    sequences = ["", "*", "**", "MK", "mk*", "M*K", "AAAAAAAAA", "AAAAAAAA", "M_K"] * 2
    for _ in range(5):
        protein = dna(rng, 90, amino_acids)
        for _ in range(14):
            protein = mutate_sequence(
                rng, protein, rng.choice([0, 0.02, 0.04]), amino_acids
            )
            sequences.append(
                rng.choice([protein, protein + "*", protein.lower(), protein[:49]])
            )
    return _with_lineage(rng, [_make_sequence(rng, sequence) for sequence in sequences])


def _make_region_features(rng):
    def sample_values(pool):
        return rng.choice(
            [None, [], [None], rng.sample(pool, 1), [None, *rng.sample(pool, 2)]]
        )

    def sample_bounds():
        start = rng.choice([-5, 0, 10, 4090, 4096, 65530, 70000, 2**24 + 10])
        return start, start + rng.choice([-3, 0, 6, 10, 5000, 70000, 2**40])

    rows = []
    for n in range(90):
        region_key = (
            rng.choice(["d", "d", "D", "é"]),
            f"g{n % 30}",
            f"c.region00{n // 30}.gbk",
        )
        domains = _sample_domains(rng) if n % 9 else []
        products = rng.choice([domains[-1:]] * 4 + [sample_values(["a", "B", "é", ""])])
        for _ in range(rng.randrange(3)):
            contig_edge = sample_values(["True", "False", "true"])
            rows.append(
                (
                    *region_key,
                    "region",
                    {"product": products, "contig_edge": contig_edge},
                    *sample_bounds(),
                )
            )
            rows.append((*region_key, "protocluster", {}, *sample_bounds()))
        for _ in range(rng.randrange(6)):
            qualifiers = {
                name: sample_values(EDGE_CASE_TEXTS)
                for name in ("product", "note", "locus_tag")
            }
            qualifiers["translation"] = sample_values(
                ["MK*", "", "M K", "m_k", "L" * 130]
            )
            feature_type = rng.choice(
                ["CDS"] * 6 + ["cds", "a_type_longer_than_the_column"]
            )
            rows.append((*region_key, feature_type, qualifiers, *sample_bounds()))
        rows += [
            (*region_key, "domain", {"domain_id": [None, name]}, *sample_bounds())
            for name in domains
        ]
        rows.append(
            (
                *region_key,
                "domain",
                {"domain_id": rng.choice([None, domains[:2]])},
                *sample_bounds(),
            )
        )
    return _shuffle_with_duplicates(rng, rows)


def _make_annotation_runs(rng):
    paths = [
        "in/a.fa",
        "in/a.faa",
        "IN/a.fa",
        "gone.fa",
        *(f"gb/{n}.gb" for n in range(4)),
    ]
    rows = []
    for run_id in rng.sample(range(-5, 99), 30):
        started_at = START_TIME + timedelta(
            hours=rng.randrange(4), microseconds=rng.choice([0, 0, -1])
        )
        exit_code = rng.choice([0, 0, 0, 1, -9, None])
        params = [None, "", "--fast", "--Fast"][run_id % 4]
        finished_at = (
            started_at + timedelta(seconds=run_id * 1.5) if run_id % 5 else None
        )
        rows.append(
            (
                run_id,
                run_id % 3,
                rng.choice(paths),
                params,
                started_at,
                finished_at,
                exit_code,
                START_TIME,
            )
        )
    return _shuffle_with_duplicates(rng, rows * 2)


def _make_ingest_requests(rng):
    paths = [*READ_FILES, None, "run/a.fq ", "new/c.gz", "new/c.GZ", "new/c.bz2", ""]
    rows = [
        (
            day % 12,
            rng.choice(["run", "", "new"]),
            rng.choice(paths),
            START_TIME + timedelta(day),
        )
        for day in range(60)
    ]
    exact_matches = [(20, "run", path) for path in ("run/a.fq", "run/A.fq", None)] + [
        (21, "", "top.fq")
    ]
    return _shuffle_with_duplicates(
        rng, rows + [(*row, START_TIME) for row in exact_matches]
    )
