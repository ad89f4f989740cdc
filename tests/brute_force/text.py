"""Line-by-line reference parsers for the text formats."""

import re
from collections import defaultdict
from types import SimpleNamespace

SEQUENCE_MARKER = "\n>>>>>file_path:"
REGION_MARKER = ">>>split_gbk_file:#"
ACCESSION_REGEX = r"([A-Za-z0-9_.]+):"


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def reverse_complement(letters):
    return letters[::-1].translate(str.maketrans("ACGT", "TGCA"))


def join_scores(scores, null="null"):
    return (
        None
        if scores is None
        else ",".join(null if s is None else str(s) for s in scores)
    )


def split_lines(body):
    return [] if body is None else re.split(r"\r?\n", body)


def split_records_at_marker(lines, marker):
    records = []
    for line in lines:
        if line.startswith(marker):
            records.append([])
        if records:
            records[-1].append(line)
    return records


def find_fastq_record_starts(lines):
    def is_quality_line(i):
        return (
            i >= 3
            and lines[i - 3].startswith("@")
            and len(lines[i - 2]) == len(lines[i])
            and lines[i - 1].startswith("+")
        )

    return [
        i
        for i, line in enumerate(lines)
        if i == 0 or line[:1] == "@" and not is_quality_line(i)
    ]


def split_fastq_records(body):
    lines = split_lines(body)
    starts = find_fastq_record_starts(lines)
    records = [lines[start:end] for start, end in zip(starts, [*starts[1:], None])]
    for record in records:
        while record and record[-1] == "":
            record.pop()
    return records


def find_fastq_defect(lines):
    if len(lines) < 4:
        return "too_few_lines"
    return None if all("!" <= char <= "~" for char in lines[3]) else "bad_quality"


def fastq_reads(path, body, records=None):
    reads = []
    for record_id, lines in enumerate(
        split_fastq_records(body) if records is None else records
    ):
        if not find_fastq_defect(lines):
            seq_id, _, description = lines[0].removeprefix("@").partition(" ")
            reads.append(
                SimpleNamespace(
                    file_path=path,
                    record_id=record_id,
                    seq_id=seq_id,
                    description=description,
                    sequence=lines[1],
                    length=len(lines[1]),
                    quality_scores=[ord(char) - 33 for char in lines[3]],
                )
            )
    return reads


def parse_location_numbers(location):
    return [
        int(digits)
        for digits in re.findall("[0-9]+", re.sub(ACCESSION_REGEX, "", location))
    ]


def parse_genbank_features(body):
    """Parse a file's features, each with its index, type, location, qualifiers and DNA.

    Features whose location has no coordinates are skipped.
    """
    lines, raw_features = split_lines(body), []
    for header_idx in (
        i for i, line in enumerate(lines) if line.startswith("FEATURES")
    ):
        end = header_idx + 1
        while end < len(lines) and lines[end][:1] in ("", " "):
            end += 1
        starts = [
            i for i in range(header_idx + 1, end) if re.match(" {5}[^ ]", lines[i])
        ]
        dna = _parse_origin(lines[end:])
        raw_features += [
            (lines[a:b], dna, header_idx) for a, b in zip(starts, [*starts[1:], end])
        ]
    features = [
        _parse_feature(index, *feature) for index, feature in enumerate(raw_features)
    ]
    return [feature for feature in features if feature]


def _parse_origin(lines):
    sequence = ""
    if lines and lines[0].startswith("ORIGIN"):
        for line in lines[1:]:
            if line.startswith("//"):
                break
            sequence += re.sub("[^A-Za-z]", "", line)
    return sequence.upper()


def _parse_feature(index, lines, dna, table_start):
    feature_type, _, location = lines[0][5:].partition(" ")
    for line in lines[1:]:
        if line.lstrip(" ").startswith("/"):
            break
        location += line
    location = location.replace(" ", "")
    positions = parse_location_numbers(location)
    if not positions:
        return None
    between_bases = re.fullmatch(
        r"[0-9]+\^[0-9]+", re.sub(ACCESSION_REGEX, "", location)
    )
    return SimpleNamespace(
        index=index,
        feature_type=feature_type,
        location=location,
        feature_start=positions[0] if between_bases else min(positions) - 1,
        feature_end=positions[0] if between_bases else max(positions),
        feature_qualifiers=_parse_qualifiers(lines[1:]),
        dna=dna,
        table=table_start,
    )


def _parse_qualifiers(lines):
    entries, qualifiers = [], defaultdict(list)
    for line in filter(None, (line.strip(" ") for line in lines)):
        if line.startswith("/") and not (entries and entries[-1].count('"') % 2):
            entries.append(line)
        elif entries:
            entries[-1] += " " + line
    for entry in entries:
        name, _, value = entry[1:].partition("=")
        if value.startswith('"'):
            value = value[1:].removesuffix('"').replace('""', '"')
        qualifiers[name].append(
            value.replace(" ", "") if name == "translation" else value
        )
    return qualifiers


def extract_location_sequence(location, dna):
    """Extract a location's sequence by recursive descent, or return None if it is unresolvable."""
    if range_match := re.fullmatch(r"([0-9]+)(?:\.\.([0-9]+))?", location):
        start = int(range_match[1])
        end = int(range_match[2] or range_match[1])
        return dna[start - 1 : end] if 1 <= start <= end <= len(dna) else None
    op_match = re.fullmatch(r"(join|order|complement)\((.*)\)", location)
    if not op_match:
        return None
    operands, depth = [""], 0
    for char in op_match[2]:
        depth += (char == "(") - (char == ")")
        if depth < 0:
            return None
        if char == "," and depth == 0:
            operands.append("")
        else:
            operands[-1] += char
    parts = [extract_location_sequence(operand, dna) for operand in operands]
    if None in parts or (op_match[1] == "complement" and len(parts) > 1):
        return None
    return (
        reverse_complement(parts[0]) if op_match[1] == "complement" else "".join(parts)
    )
