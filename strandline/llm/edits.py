"""An exact edit distance threshold check that avoids the quadratic algorithm where possible."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_position,
    call_function,
    greatest,
    least,
    levenshtein,
    lit,
    octet_length,
    regexp_extract_all,
    reverse,
    shiftright,
    split,
    struct,
    substr,
    substring,
    when,
    zip_with,
)

from strandline.functions.columns import bind

_ANCHOR_LENGTH = 16
_LEAST_LOOKAHEAD = 96
_LOOKAHEAD_PER_BYTE = 8
_MOST_LOOKAHEAD = 1 << 16
_MAX_EXACT_GAP = 1024


def within_edit_distance(left: Column, right: Column, max_edits: Column) -> Column:
    """Check whether two texts of single-space-separated words are at most ``max_edits`` apart.

    Greedily matching anchors and editing the gaps gives an upper bound on the distance, which
    resolves most pairs. The rest fall back to Levenshtein distance, computed on the span between
    the first and last difference.
    """
    distance = _bind_word_arrays(
        left, right, lambda a, b: _bounded_levenshtein(a, b, max_edits)
    )
    return (_greedy_alignment_cost(left, right, max_edits) <= max_edits) | (
        distance >= 0
    )


def ends_within_edit_distance(
    texts: Sequence[Column], lengths: Sequence[Column], max_edits: Column
) -> Column:
    """Return false only if two texts' prefixes or suffixes alone need over ``max_edits`` edits.

    Trimming the same number of characters from the same end of both texts never increases their
    distance, so the remainder gives a lower bound. Keeping two characters per allowed edit is
    enough to reject unrelated texts.
    """
    n_trimmed = greatest(greatest(*lengths) - 2 * max_edits, lit(0))
    prefixes = [
        substring(text, 1, length - n_trimmed) for text, length in zip(texts, lengths)
    ]
    suffixes = [reverse(substr(text, n_trimmed + 1)) for text in texts]

    def shares_anchor(source: Column, target: Column) -> Column:
        positions = 1, shiftright(max_edits, 1)
        has_outer, has_inner = (
            target.contains(substring(source, pos, _ANCHOR_LENGTH)) for pos in positions
        )
        return has_outer | has_inner

    def may_match(left: Column, right: Column) -> Column:
        # Ends that each contain an anchor from the other rarely exceed the limit; skip Levenshtein.
        are_related = shares_anchor(left, right) & shares_anchor(right, left)
        return are_related | (call_function("levenshtein", left, right, max_edits) >= 0)

    return may_match(*prefixes) & may_match(*suffixes)


def edit_distance_upper_bound(left: Column, right: Column) -> Column:
    """Return an upper bound on the edit distance of single-spaced texts, in near-linear time."""
    return _greedy_alignment_cost(left, right, lit(_MAX_EXACT_GAP))


def edit_distance_lower_bound(
    left: Column, right: Column, min_edits: Column, max_edits: Column
) -> Column:
    """Return a lower bound on the edit distance of two single-spaced texts.

    The bound is exact for distances above ``min_edits`` and up to ``max_edits``.
    """
    distance = _bind_word_arrays(
        left, right, lambda a, b: _bounded_levenshtein(a, b, max_edits)
    )
    capped_distance = bind(distance, lambda n: when(n < 0, max_edits).otherwise(n))
    return when(
        _greedy_alignment_cost(left, right, min_edits) <= min_edits, 0
    ).otherwise(capped_distance)


def _bind_word_arrays(
    left: Column, right: Column, func: Callable[[Column, Column], Column]
) -> Column:
    return bind(
        split(left, " "), lambda a: bind(split(right, " "), lambda b: func(a, b))
    )


def _greedy_alignment_cost(left: Column, right: Column, target_cost: Column) -> Column:
    """Return an upper bound on the distance: the edits in the gaps between shared anchors.

    The lookahead grows while no anchor matches. A gap that is long relative to ``target_cost``
    counts as fully rewritten. Positions are byte offsets, which can be indexed without a scan.
    """
    max_exact_gap = least(target_cost + 2 * _ANCHOR_LENGTH, lit(_MAX_EXACT_GAP))

    def make_state(
        left_pos: Column, right_pos: Column, unmatched: Column, cost: Column
    ) -> Column:
        fields = {
            "ours": left_pos,
            "theirs": right_pos,
            "unmatched": unmatched,
            "cost": cost,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    def compute_gap_cost(gap: Column) -> Column:
        lengths = F.length(gap[0]), F.length(gap[1])
        exact_cost = when(least(*lengths) <= max_exact_gap, levenshtein(gap[0], gap[1]))
        return exact_cost.otherwise(greatest(*lengths))

    def align(encoded: Column) -> Column:
        def peek(acc: Column, n_bytes: Column) -> Column:
            return substring(encoded[1], acc.theirs, n_bytes).cast("string")

        def add_gap_cost(acc: Column, skipped: Column) -> Column:
            unmatched = substring(encoded[0], acc.ours, acc.unmatched).cast("string")
            return acc.cost + bind(array(unmatched, skipped), compute_gap_cost)

        def match_anchor(acc: Column, anchor: Column) -> Column:
            size = octet_length(anchor)

            def advance(n_skipped: Column | int, cost: Column) -> Column:
                left_pos = acc.ours + acc.unmatched
                right_pos = acc.theirs + n_skipped
                return make_state(left_pos + size, right_pos + size, lit(0), cost)

            def advance_past_gap(skipped: Column) -> Column:
                return advance(octet_length(skipped), add_gap_cost(acc, skipped))

            capped_unmatched = least(
                acc.unmatched, lit(_MOST_LOOKAHEAD // _LOOKAHEAD_PER_BYTE)
            )
            lookahead = peek(
                acc, _LEAST_LOOKAHEAD + _LOOKAHEAD_PER_BYTE * capped_unmatched
            )
            is_aligned = (acc.unmatched == 0) & (peek(acc, size) == anchor)
            return (
                when(is_aligned, advance(0, acc.cost))
                .when(
                    lookahead.contains(anchor),
                    bind(_substring_before(lookahead, anchor), advance_past_gap),
                )
                .otherwise(
                    make_state(acc.ours, acc.theirs, acc.unmatched + size, acc.cost)
                )
            )

        def finish(acc: Column) -> Column:
            remainder = substring(encoded[0], acc.ours, octet_length(encoded[0])).cast(
                "string"
            )
            return acc.cost + bind(
                array(remainder, peek(acc, octet_length(encoded[1]))), compute_gap_cost
            )

        anchors = regexp_extract_all(left, lit(f"(?s).{{{_ANCHOR_LENGTH}}}"), 0)
        return aggregate(
            anchors, make_state(*map(lit, (1, 1, 0, 0))), match_anchor, finish
        )

    return bind(array(left.cast("binary"), right.cast("binary")), align)


def _substring_before(text: Column, delimiter: Column) -> Column:
    return call_function("substring_index", text, delimiter, lit(1))


def _bounded_levenshtein(
    left_words: Column, right_words: Column, max_edits: Column
) -> Column:
    """Return the exact edit distance, or -1 if it exceeds ``max_edits``."""

    def common_prefix_length(first: Column, second: Column) -> Column:
        matches = zip_with(first, second, lambda a, b: a.eqNullSafe(b))
        return greatest(array_position(matches, False) - 1, lit(0))

    # Keep at least one word of each text, so that the same spaces are trimmed from both.
    max_trimmed = least(F.size(left_words), F.size(right_words)) - 1

    def trim_and_compare(n_prefix: Column, n_suffix: Column) -> Column:
        trimmed_texts = [
            array_join(
                F.slice(words, n_prefix + 1, F.size(words) - n_prefix - n_suffix), " "
            )
            for words in (left_words, right_words)
        ]
        return call_function("levenshtein", *trimmed_texts, max_edits)

    def compare_after_prefix(n_prefix: Column) -> Column:
        n_suffix = least(
            common_prefix_length(reverse(left_words), reverse(right_words)),
            max_trimmed - n_prefix,
        )
        return bind(n_suffix.cast("int"), lambda n: trim_and_compare(n_prefix, n))

    return bind(
        least(common_prefix_length(left_words, right_words), max_trimmed).cast("int"),
        compare_after_prefix,
    )
