"""Test batched open reading frame (ORF) detection against a per-sequence reference."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from strandline.functions.orfs import find_frames

DNA_FRAGMENTS = st.sampled_from(
    ["ATG", "TAA", "tga", "CAT", "TTA", "CTA", "GGC", "A", "T", "G", "N"]
)
SEQUENCES = st.none() | st.lists(DNA_FRAGMENTS, max_size=30).map("".join)


def reference_orfs(dna: str, min_codons: int) -> list[tuple[int, int, int]]:
    reverse_complement = dna.translate(str.maketrans("ACGT", "TGCA"))[::-1]
    start_by_stop = {}
    for strand, bases in ((1, dna), (-1, reverse_complement)):
        for match in re.finditer("(?=(ATG(?:...)*?(?:TAA|TAG|TGA)))", bases):
            start_by_stop.setdefault((strand, match.end(1)), match.start())
    return sorted(
        (
            (strand, start, end)
            if strand > 0
            else (strand, len(dna) - end, len(dna) - start)
        )
        for (strand, end), start in start_by_stop.items()
        if end - start >= 3 * min_codons + 3
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(SEQUENCES, max_size=8), st.integers(1, 4))
def test_orfs_do_not_cross_sequence_boundaries(sequences, min_codons):
    batch = pa.array(["ATG", *sequences, "TAA"], pa.string())[1:-1]
    for dna, orfs in zip(
        sequences, find_frames(batch, min_codons).to_pylist(), strict=True
    ):
        coordinates = sorted(
            (orf["strand"], orf["orf_start"], orf["orf_end"]) for orf in orfs
        )
        assert coordinates == reference_orfs((dna or "").upper(), min_codons)


def test_orfs_are_translated_on_both_strands():
    actual = find_frames(pa.array(["cATGGNCtggTAA", "TTAAAACATg"]), 1).to_pylist()
    assert [[tuple(orf.values()) for orf in orfs] for orfs in actual] == [
        [(1, 1, 13, "MXW")],
        [(-1, 0, 9, "MF")],
    ]
