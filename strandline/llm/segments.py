"""Find all maximal-scoring segments of a sequence in linear time (Ruzzo and Tompa, ISMB 1999)."""

from collections.abc import Iterable
from typing import NamedTuple


class Segment(NamedTuple):
    """An inclusive index range from ``first`` to ``last``, with its total score."""

    first: int
    last: int
    score: float


class _Candidate(NamedTuple):
    first: int
    last: int
    total_before: float
    total_after: float
    lower_start: int


def find_maximal_segments(
    positive_scores: Iterable[tuple[int, float]], background: float
) -> list[Segment]:
    """Return the disjoint maximal-scoring segments, ordered by position.

    A segment is maximal if extending or trimming it would not improve its score.
    ``positive_scores`` holds the (position, score) of each item scoring above 0, sorted by
    position. Every other item scores ``background``, which must be negative.
    """
    stack: list[_Candidate] = []
    total, prev_position = 0.0, -1
    for position, score in positive_scores:
        total_before = total + (position - prev_position - 1) * background
        first = position
        total = total_before + score
        prev_position = position
        # Find the nearest candidate with a lower starting total. If its ending total is also
        # lower, merge it and all later candidates into the current segment.
        candidate_idx = len(stack) - 1
        while candidate_idx >= 0:
            candidate = stack[candidate_idx]
            if candidate.total_before < total_before:
                if candidate.total_after >= total:
                    break
                first = candidate.first
                total_before = candidate.total_before
                del stack[candidate_idx:]
            candidate_idx = candidate.lower_start
        stack.append(_Candidate(first, position, total_before, total, candidate_idx))
    return [Segment(c.first, c.last, c.total_after - c.total_before) for c in stack]
