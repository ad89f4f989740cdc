"""Brute-force reference queries for FASTQ, FASTA and GenBank ingestion and job tracking."""

import hashlib
import re
from collections import Counter
from itertools import takewhile, zip_longest

from tests.brute_force.sequences import (
    flat,
    folder_of,
    is_valid,
    key_of,
    safe_divide,
    trimmed,
)
from tests.brute_force.text import (
    SEQUENCE_MARKER,
    find_fastq_defect,
    fastq_reads,
    split_fastq_records,
    find_fastq_record_starts,
    group_by,
    join_scores,
    split_lines,
    split_records_at_marker,
)


def _small_files(data):
    return {row.file_path: row.body for row in data.fastq_files}


def _parse_reads(files):
    return [read for path, body in files.items() for read in fastq_reads(path, body)]


def checksum_row(path, body):
    return path, len(body.encode()), hashlib.md5(body.encode()).hexdigest()


def fastq_small_files_ingest(data):
    return map(flat, _parse_reads(_small_files(data)))


stream_fastq_ingest = fastq_small_files_ingest


def fastq_literal_split_ingest(data):
    for path, body in _small_files(data).items():
        records = [
            chunk.rstrip("\n").split("\n") for chunk in (body or "").split("\n@")
        ]
        yield from map(flat, fastq_reads(path, body, records))


def reads_with_offset(path, body):
    reads = fastq_reads(path, body)
    quality_chars = [chr(score + 33) for read in reads for score in read.quality_scores]
    offset = (
        64
        if quality_chars and min(quality_chars) >= "@" and max(quality_chars) > "J"
        else 33
    )
    for read in reads:
        read.offset, read.quality_scores = offset, [
            s + 33 - offset for s in read.quality_scores
        ]
    return reads


def fastq_quality_offset_ingest(data):
    for file in _small_files(data).items():
        for read in reads_with_offset(*file):
            yield *key_of(read), read.seq_id, read.offset, join_scores(
                read.quality_scores
            )


def _find_malformed_records(files):
    for path, body in files.items():
        for record_id, lines in enumerate(split_fastq_records(body)):
            if lines and find_fastq_defect(lines):
                text = "\n".join(lines).removeprefix("@")
                excerpt = text[:50] + "..." * (len(text) >= 50)
                yield path, record_id, find_fastq_defect(lines), len(lines), excerpt


def fastq_malformed_records(data):
    return _find_malformed_records(_small_files(data))


def fastq_archive_malformed_records(data):
    return _find_malformed_records(_archived_files(data))


def malformed_lines(files):
    starts = {
        path: find_fastq_record_starts(split_lines(body))
        for path, body in files.items()
    }
    return [
        (path, starts[path][record_id] + 1, *rest)
        for path, record_id, *rest in _find_malformed_records(files)
    ]


def fastq_big_files_malformed_records(data):
    return malformed_lines(reassemble_files(data))


def _small_file_mates(data):
    return group_mates(_small_files(data))


def group_mates(files, parse=fastq_reads):
    """Return R1 and R2 reads by (sample, pair ID), and the (sample, mate) keys that have a file."""
    mates, mate_files = {}, set()
    for path, body in sorted(files.items()):
        if match := re.fullmatch(r"(?s)(.*)_R([12])\.(fastq|fq)", path):
            mate_files.add((match[1], int(match[2])))
            for read in parse(path, body):
                pair_id = (
                    read.seq_id[:-2]
                    if read.seq_id.endswith(("/1", "/2"))
                    else read.seq_id
                )
                mates.setdefault((match[1], pair_id), ([], []))[
                    int(match[2]) - 1
                ].append(read)
    return mates, mate_files


def fastq_paired_ingest(data):
    for pair_key, mate_reads in _small_file_mates(data)[0].items():
        for r1, r2 in zip(*mate_reads):
            yield *key_of(r1), *pair_key, *flat(r1)[3:], *flat(r2)[4:]


def fastq_orphan_mates(data):
    mates, mate_files = _small_file_mates(data)
    for (sample, pair_id), mate_reads in mates.items():
        for r1, r2 in zip_longest(*mate_reads):
            if not (r1 and r2):
                mate = 1 if r1 else 2
                reason = "surplus" if all(mate_reads) else "no_mate"
                reason = reason if (sample, 3 - mate) in mate_files else "no_mate_file"
                yield *key_of(r1 or r2), sample, pair_id, mate, reason


def stream_mate_pairing(data):
    for sample, entries in group_by(
        _small_file_mates(data)[0].items(), lambda item: item[0][0]
    ).items():
        pairs = [pair for _, mate_reads in entries for pair in zip(*mate_reads)]
        unpaired_counts = [
            sum(len(mate_reads[i]) for _, mate_reads in entries) - len(pairs)
            for i in (0, 1)
        ]
        yield sample, len(pairs), sum(
            a.length + b.length for a, b in pairs
        ), *unpaired_counts


def fastq_delivery_clean_pairs(data):
    mates, _ = group_mates(
        reassemble_files(data, "fastq_mate_blocks"), reads_with_offset
    )
    for sample, entries in group_by(mates.items(), lambda item: item[0][0]).items():
        pairs = sorted(
            (pair for _, mate_reads in entries for pair in zip(*mate_reads)),
            key=lambda p: key_of(p[0]),
        )
        n_orphans = sum(
            len(r1_reads + r2_reads) for _, (r1_reads, r2_reads) in entries
        ) - 2 * len(pairs)
        valid_pairs = [pair for pair in pairs if all(map(is_valid, pair))]
        by_n_passing = group_by(
            valid_pairs, lambda pair: sum(len(trimmed(read)[1]) >= 30 for read in pair)
        )
        by_sequence = group_by(
            by_n_passing[2], lambda pair: tuple(read.sequence.upper() for read in pair)
        )
        clean_scores = [
            max((trimmed(a)[1] + trimmed(b)[1] for a, b in group), key=sum)
            for group in by_sequence.values()
        ]
        drop_counts = (
            len(pairs) - len(valid_pairs),
            len(by_n_passing[0]),
            len(by_n_passing[1]),
            len(by_n_passing[2]) - len(clean_scores),
        )
        yield sample, n_orphans, *drop_counts, len(clean_scores), sum(
            map(len, clean_scores)
        ), sum(map(sum, clean_scores))


def fastq_archive_custom_marker(data):
    marker = "##[member|v2]*"
    for path, body in _small_files(data).items():
        if (
            body is not None
            and path
            and "\t" not in path
            and marker not in f"{path}\t{body}"
        ):
            reads, (*_, md5) = fastq_reads(path, body), checksum_row(
                path, f"\n{marker}{path}\t{body}\n"
            )
            yield path, md5, len(reads), *_sum_bases_and_scores(reads)


def _packable_files(data):
    return {
        path: body
        for path, body in _small_files(data).items()
        if body is not None and path and "\n" not in path
        if SEQUENCE_MARKER[1:] not in path and SEQUENCE_MARKER[1:] not in body
    }


def small_files_archive_write(data):
    return [checksum_row(path, body) for path, body in _packable_files(data).items()]


def fastq_pack_load_validate_store(data):
    for path, body in _packable_files(data).items():
        reads = fastq_reads(path, body)
        valid_reads = list(filter(is_valid, reads))
        yield path, len(valid_reads), len(reads) - len(
            valid_reads
        ), *_sum_bases_and_scores(valid_reads)


def _sum_bases_and_scores(reads):
    return sum(read.length for read in reads), sum(
        sum(read.quality_scores) for read in reads
    )


def part_files(data, kind):
    return [
        row
        for row in data.archive_files
        if row.kind == kind
        and row.body
        and row.file_path.split("/")[-1].startswith("part-")
    ]


def _member_copies(data):
    copies = {}
    for archive in part_files(data, "fastq"):
        for member in archive.body.split(SEQUENCE_MARKER)[1:]:
            path, newline, content = member.removesuffix("\n").partition("\n")
            if path and newline:
                copies.setdefault(path, []).append((content, archive.file_path))
    return copies


def _archived_files(data):
    return {
        path: max(sorted(content for content, _ in copies), key=len)
        for path, copies in _member_copies(data).items()
    }


def _archived_reads(data):
    return _parse_reads(_archived_files(data))


def fastq_archive_ingest(data):
    return map(flat, _archived_reads(data))


def stream_archive_ingest(data):
    for path, reads in group_by(
        _archived_reads(data), lambda read: read.file_path
    ).items():
        yield path, len(reads), *_sum_bases_and_scores(reads)


def archive_member_index(data):
    for path, copies in _member_copies(data).items():
        contents, archives = map(set, zip(*copies))
        max_length = max(map(len, contents))
        yield path, len(copies), len(contents), len(archives), max_length, min(archives)


def reassemble_files(data, table="fastq_blocks"):
    sorted_blocks = sorted(
        {(row.file_path, row.block_no, row.body) for row in getattr(data, table)}
    )
    by_file = group_by(sorted_blocks, lambda block: block[0])
    return {
        path: "".join(body for *_, body in blocks) for path, blocks in by_file.items()
    }


def fastq_big_files_resume(data):
    for path, body in reassemble_files(data).items():
        reads = fastq_reads(path, body)
        yield path, len(reads), sum(read.length for read in reads)


def fastq_big_files_validity(data):
    for path, body in reassemble_files(data).items():
        n_malformed = sum(
            bool(lines and find_fastq_defect(lines))
            for lines in split_fastq_records(body)
        )
        reads = fastq_reads(path, body)
        valid_reads = list(filter(is_valid, reads))
        yield path, n_malformed, len(reads) - len(valid_reads), len(
            valid_reads
        ), _sum_bases_and_scores(valid_reads)[0]


def reads_append_new_files(data):
    staged = group_by(data.seq_reads, lambda read: read.file_path)
    incoming = group_by(_parse_reads(_small_files(data)), lambda read: read.file_path)
    for path, reads in (incoming | staged).items():
        n_bases = sum(len(read.sequence or "") for read in reads)
        yield path, "staged" if path in staged else "added", len(reads), n_bases


def diff_row_sets(old_rows, new):
    """Return a file's change status and its counts of unchanged, added and removed rows."""
    status = "new" if not old_rows else "unchanged" if old_rows == new else "changed"
    return status, len(old_rows & new), len(new - old_rows), len(old_rows - new)


def staged_reads_changes(data):
    staged = group_by(data.seq_reads, lambda read: read.file_path)
    for path, reads in group_by(
        _parse_reads(_small_files(data)), lambda read: read.file_path
    ).items():
        yield path, *diff_row_sets(set(map(flat, staged[path])), set(map(flat, reads)))


def parse_fasta_records(body):
    for header, *seq_lines in split_records_at_marker(split_lines(body), ">"):
        seq_id, _, description = header[1:].partition(" ")
        yield seq_id, description, "".join(seq_lines), len("".join(seq_lines))


def fasta_ingest(data):
    for file in data.genome_files:
        if file.file_path.endswith((".fa", ".fasta", ".faa")):
            kind = "protein" if file.file_path.endswith(".faa") else "contig"
            for record_id, record in enumerate(parse_fasta_records(file.body)):
                yield file.file_path, record_id, kind, *record


def _lines_from_prefix(lines, prefix):
    return next(
        (lines[i:] for i, line in enumerate(lines) if line.startswith(prefix)), []
    )


def genbank_contigs_ingest(data):
    for file in data.genome_files:
        if not file.file_path.endswith((".gb", ".gbk", ".gbff")):
            continue
        for record_id, lines in enumerate(
            split_records_at_marker(split_lines(file.body), "LOCUS")
        ):
            locus_fields = list(filter(None, lines[0].split(" ")))
            origin_lines = _lines_from_prefix(lines, "ORIGIN")
            if len(locus_fields) < 2 or not _lines_from_prefix(origin_lines, "//"):
                continue
            first, *rest = _lines_from_prefix(lines, "DEFINITION") or [""]
            definition_lines = [
                first[10:],
                *takewhile(lambda line: line.startswith(" "), rest),
            ]
            raw_seq = "".join(
                takewhile(lambda line: not line.startswith("//"), origin_lines[1:])
            )
            seq = re.sub("[0-9 ]", "", raw_seq).encode().upper().decode()
            description = " ".join(line.strip(" ") for line in definition_lines)
            yield file.file_path, record_id, locus_fields[1], description, seq, len(seq)


def genome_duplicate_files(data):
    contigs = [row for row in fasta_ingest(data) if row[2] == "contig"]
    sequences_by_file = {}
    for path, *_, seq, _ in (*contigs, *genbank_contigs_ingest(data)):
        if seq:
            sequences_by_file.setdefault(path, set()).add(seq.encode().upper())
    for sequences, paths in group_by(
        sequences_by_file, lambda path: frozenset(sequences_by_file[path])
    ).items():
        yield from ((path, len(sequences), min(paths), len(paths)) for path in paths)


def staged_table_reuse_check(data):
    staged_by_dir = group_by({read.file_path for read in data.seq_reads}, folder_of)
    for key, rows in group_by(
        data.ingest_requests, lambda r: (r.request_id, r.run_dir)
    ).items():
        requested = {row.file_path for row in rows} - {None}
        staged = set(staged_by_dir[key[1]])
        decision = (
            "load" if not staged else "reuse" if requested == staged else "conflict"
        )
        yield *key, len(requested), len(staged), len(requested - staged), len(
            staged - requested
        ), decision


def pending_files(data):
    excluded_paths = {None, *(read.file_path for read in data.seq_reads)}
    for path, rows in group_by(data.ingest_requests, lambda row: row.file_path).items():
        if path not in excluded_paths:
            first_requested_at = min(row.requested_at for row in rows)
            yield path, len(
                {row.request_id for row in rows}
            ), first_requested_at, not path.endswith(".gz")


def list_genome_files(data):
    """Yield each genome file with its extension and output path."""
    for file in data.genome_files:
        stem, _, extension = file.file_path.rpartition(".")
        if re.fullmatch(
            r"(?s)[^.].*\.(gbff|gbk?|fasta|faa?)", file.file_path.split("/")[-1]
        ):
            yield file, extension, f"out/{stem}"


def genome_batch_manifest(data):
    genomes = list(list_genome_files(data))
    folder_counts = Counter(folder_of(file.file_path) for file, _, _ in genomes)
    output_counts = Counter(output_path for _, _, output_path in genomes)
    for file, extension, output_path in genomes:
        folder = folder_of(file.file_path)
        has_collision = output_counts[output_path] > 1
        yield file.file_path, folder, extension, file.size_bytes, output_path, folder_counts[
            folder
        ], has_collision


def _group_attempts(data, key):
    unique_runs = {row.run_id: row for row in data.annotation_runs}.values()
    return group_by(
        sorted(unique_runs, key=lambda row: (row.started_at, row.run_id)), key
    )


def _attempt_status(attempt):
    return {0: "succeeded", None: "lost"}.get(attempt.exit_code, "failed")


def annotation_batch_summary(data):
    for batch_id, attempts in _group_attempts(data, lambda row: row.batch_id).items():
        exit_codes = list(
            {attempt.input_path: attempt.exit_code for attempt in attempts}.values()
        )
        yield batch_id, len(exit_codes), exit_codes.count(0), len(
            exit_codes
        ) - exit_codes.count(0), len(attempts)


def annotation_retry_list(data):
    attempts_by_path = _group_attempts(data, lambda row: row.input_path)
    for file, _, output_path in list_genome_files(data):
        attempts = attempts_by_path[file.file_path]
        if not attempts:
            yield file.file_path, output_path, "never_run", 0, None, None
        elif attempts[-1].exit_code != 0 or file.modified_at > attempts[-1].started_at:
            reason = "changed" if attempts[-1].exit_code == 0 else "failed"
            yield file.file_path, output_path, reason, len(attempts), attempts[
                -1
            ].run_id, attempts[-1].exit_code


def annotation_cost_by_params(data):
    for params, attempts in _group_attempts(
        data, lambda row: row.extra_params or ""
    ).items():
        by_status = group_by(attempts, _attempt_status)
        success_secs, failure_secs = (
            [
                (a.finished_at - a.started_at).total_seconds()
                for a in group
                if a.finished_at
            ]
            for group in (by_status["succeeded"], by_status["failed"])
        )
        counts = [len(by_status[status]) for status in ("succeeded", "failed", "lost")]
        duration_stats = (
            safe_divide(sum(success_secs), len(success_secs)),
            max(success_secs, default=None),
            float(sum(failure_secs)),
        )
        yield params, len(attempts), *counts, *duration_stats


def stream_annotation_outcomes_hourly(data):
    by_hour = _group_attempts(
        data, lambda row: row.started_at.replace(minute=0, second=0, microsecond=0)
    )
    for hour, attempts in by_hour.items():
        counts = Counter(map(_attempt_status, attempts))
        yield hour, len(attempts), counts["succeeded"], counts["failed"], counts["lost"]


def stream_annotation_status_upsert(data):
    for path, (*_, latest) in _group_attempts(data, lambda row: row.input_path).items():
        yield path, latest.run_id, latest.batch_id, latest.started_at, _attempt_status(
            latest
        )
