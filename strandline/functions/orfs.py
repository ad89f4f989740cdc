"""Open reading frame (ORF) detection using the standard genetic code."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from strandline.functions.buffers import flatten_strings

# The standard genetic code, with each codon position in T, C, A, G order.
_BASES = "TCAG"
_AMINO_ACIDS = "FFLLSSSSYY**CC*WLLLLPPPPHHQQRRRRIIIMTTTTNNKKSSRRVVVVAAAADDEEGGGG"

# Any other character is encoded as 4, and a codon containing it translates to X.
_BASE_CODES = np.array(
    [_BASES.find(chr(code).upper()) % 5 for code in range(256)], np.uint8
)
_COMPLEMENT = np.array([*map(_BASES.index, "AGTC"), 4], np.uint8)
_CODON_TABLE = np.pad(
    np.frombuffer(_AMINO_ACIDS.encode(), np.uint8).reshape(4, 4, 4),
    (0, 1),
    constant_values=ord("X"),
).ravel()


def find_frames(sequences: pa.Array, min_codons: int) -> pa.Array:
    """Return the list of ORFs for each sequence, vectorised over an Arrow batch within a task."""
    bases, offsets = flatten_strings(sequences)
    codes = _BASE_CODES[bases]
    orfs = pa.concat_batches(
        [
            batch
            for strand in (1, -1)
            for batch in _find_strand_orfs(codes, offsets, strand, min_codons)
        ]
    ).sort_by("row")
    orf_offsets = np.searchsorted(
        orfs["row"].to_numpy(), np.arange(len(offsets))
    ).astype(np.int32)
    return pa.ListArray.from_arrays(
        orf_offsets, orfs.drop_columns("row").to_struct_array()
    )


def _find_strand_orfs(
    codes: np.ndarray, offsets: np.ndarray, strand: int, min_codons: int
) -> Iterator[pa.RecordBatch]:
    """Yield the ORFs in a strand's three frames, for concatenated sequences split by ``offsets``."""
    if strand < 0:
        codes, offsets = _COMPLEMENT[codes[::-1]], len(codes) - offsets[::-1]
    translated = _CODON_TABLE[codes[:-2] * 25 + codes[1:-1] * 5 + codes[2:]]
    for frame in range(3):
        residues = translated[frame::3].copy()
        stops = np.flatnonzero(residues == ord("*"))
        rows = np.searchsorted(offsets, frame + 3 * stops, "right") - 1
        # An ORF must start after the previous stop codon and within its own sequence.
        min_starts = np.maximum(
            np.append(0, stops + 1)[:-1], (offsets[rows] - frame + 2) // 3
        )
        start_codons = np.append(np.flatnonzero(residues == ord("M")), len(residues))
        starts = start_codons[np.searchsorted(start_codons, min_starts)]
        is_orf = (stops - starts >= min_codons) & (
            frame + 3 * stops + 3 <= offsets[rows + 1]
        )
        rows, starts, stops = rows[is_orf], starts[is_orf], stops[is_orf]
        orf_start, orf_end = (
            frame + 3 * codon - offsets[rows] for codon in (starts, stops + 1)
        )
        if strand < 0:
            lengths = np.diff(offsets)[rows]
            rows, orf_start, orf_end = (
                len(offsets) - 2 - rows,
                lengths - orf_end,
                lengths - orf_start,
            )
        coords = {
            "strand": np.full(len(rows), strand, np.int32),
            "orf_start": orf_start,
            "orf_end": orf_end,
        }
        yield pa.record_batch(
            {
                "row": rows,
                **coords,
                "protein": _extract_substrings(residues, starts, stops),
            }
        )


def _extract_substrings(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Extract the substring for each start and end; ranges must be sorted and non-overlapping."""
    offsets = np.append(0, np.stack([starts, ends], axis=1))
    segments = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, *map(pa.py_buffer, (offsets, data))
    )
    return segments.take(np.arange(1, len(segments), 2)).cast(pa.string())


def open_reading_frames(dna: Column, min_codons: int) -> Column:
    """Find the longest ATG-initiated ORF ending at each stop codon, in all six frames.

    Each ORF has ``strand``, ``orf_start`` and ``orf_end`` (0-based on the input strand, including
    the stop codon) and ``protein`` (excluding the stop; a codon containing N translates to X).
    """
    if min_codons < 1:
        raise ValueError("a reading frame has at least one codon")

    @arrow_udf(
        "array<struct<strand:int,orf_start:bigint,orf_end:bigint,protein:string>>"
    )
    def find_orfs(sequences: pa.Array) -> pa.Array:
        return find_frames(sequences, min_codons)

    return find_orfs(dna)
