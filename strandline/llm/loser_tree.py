"""K-way merge of sorted string runs that never compares a known common prefix again.

Strings are rows of 64-bit words. Each has an *offset-value code* relative to a string that sorts
before it: the number of words after their common prefix, and the first of those words
(Conner, 1977). A loser tree keeps every code on the winner's path relative to the last string
output. Most comparisons are then decided by the codes alone. Strings are read only when codes are
equal, starting after their common prefix (Bingmann, Eberle and Sanders, Algorithmica 2017).
"""

import numpy as np

_WORD_BITS = 64
_EQUAL = 0


def merge_sorted_runs(
    words: np.ndarray, lcp_lengths: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Return the indices that sort the rows of ``words``, given sorted runs between ``bounds``.

    ``lcp_lengths`` is the length in words of each row's longest common prefix with the previous
    row, and 0 for the first row of a run. Runs must not be empty.
    """
    n_rows, n_words = words.shape
    n_runs = len(bounds) - 1
    flat_words = memoryview(np.ascontiguousarray(words).reshape(-1))
    sentinel = (n_words + 1) << _WORD_BITS
    codes = _offset_value_codes(words, lcp_lengths)
    run_starts = bounds[:-1].tolist()
    leaves = [(codes[row], row, run) for run, row in enumerate(run_starts)]
    # A run's first code is already in its leaf, so its slot can mark the end of the previous run.
    codes.append(sentinel)
    for row in run_starts:
        codes[row] = sentinel

    def break_tie(code: int, row: int, other_row: int) -> tuple[bool, int]:
        """Return whether ``row`` loses, and the loser's code relative to the winner."""
        end = (row + 1) * n_words
        other_end = (other_row + 1) * n_words
        for remaining in range((code >> _WORD_BITS) - 1, 0, -1):
            word = flat_words[end - remaining]
            other_word = flat_words[other_end - remaining]
            if word != other_word:
                return word > other_word, remaining << _WORD_BITS | max(
                    word, other_word
                )
        return False, _EQUAL

    losers = [None] * n_runs
    winners = [None] * n_runs + leaves
    for node in range(n_runs - 1, 0, -1):
        winner, loser = sorted(winners[2 * node : 2 * node + 2])
        code = loser[0]
        if winner[0] == code:
            should_swap, code = break_tie(code, winner[1], loser[1])
            winner, loser = (loser, winner) if should_swap else (winner, loser)
        winners[node], losers[node] = winner, [code, loser[1]]
    paths = []
    for leaf, run_length in enumerate(np.diff(bounds).tolist(), n_runs):
        paths += [
            [losers[leaf >> level] for level in range(1, leaf.bit_length())]
        ] * run_length

    order = []
    row = winners[1][1]
    for _ in range(n_rows):
        order.append(row)
        path = paths[row]
        row += 1
        code = codes[row]
        for entry in path:
            entry_code = entry[0]
            if code < entry_code:
                continue
            if code != entry_code:
                entry[0], code = code, entry_code
                entry[1], row = row, entry[1]
            elif _EQUAL < code < sentinel:
                should_swap, entry[0] = break_tie(code, row, entry[1])
                if should_swap:
                    entry[1], row = row, entry[1]
    return np.array(order)


def _offset_value_codes(words: np.ndarray, lcp_lengths: np.ndarray) -> list[int]:
    n_words = words.shape[1]
    first_mismatches = words[
        np.arange(len(words)), np.minimum(lcp_lengths, n_words - 1)
    ]
    values = np.where(lcp_lengths < n_words, first_mismatches, _EQUAL).tolist()
    offsets = [(n_words - lcp) << _WORD_BITS for lcp in range(n_words + 1)]
    return [offsets[lcp] | value for lcp, value in zip(lcp_lengths.tolist(), values)]
