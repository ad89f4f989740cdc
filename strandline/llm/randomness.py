"""Statistical tests of whether a token could have been drawn at random from its alphabet."""

import itertools
import math
from collections import Counter
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

# Alphabets used to encode keys and tokens, ordered from smallest to largest.
ALPHABETS = {
    "decimal": digits,
    "base16": digits + "abcdef",
    "base16_upper": digits + "ABCDEF",
    "lower": ascii_lowercase,
    "upper": ascii_uppercase,
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "base36_upper": digits + ascii_uppercase,
    "letters": ascii_letters,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64url": ascii_uppercase + ascii_lowercase + digits + "-_",
}


def _symbol_class(symbol: str) -> tuple[bool, bool, bool, bool]:
    return symbol.isdigit(), symbol.isupper(), symbol.islower(), symbol in "aeiouAEIOU"


_SYMBOLS = {name: frozenset(alphabet) for name, alphabet in ALPHABETS.items()}
_CLASS_SIZES = {
    name: Counter(map(_symbol_class, alphabet)) for name, alphabet in ALPHABETS.items()
}


def infer_encoding(token: str) -> str | None:
    """Return the name of the smallest alphabet containing all of the token's symbols, if any."""
    token_symbols = set(token)
    return next(
        (name for name, symbols in _SYMBOLS.items() if token_symbols <= symbols), None
    )


def combined_p_value(token: str, encoding: str) -> float:
    """Return the Sidak-corrected minimum p-value, which is roughly uniform for random tokens."""
    alphabet = ALPHABETS[encoding]
    values = list(map(alphabet.index, token))
    p_values = (
        *uniformity_p_values(token, encoding),
        runs_p_value(values, len(alphabet)),
        serial_correlation_p_value(values),
    )
    return 1 - (1 - min(p_values)) ** len(p_values)


def uniformity_p_values(token: str, encoding: str) -> tuple[float, float]:
    """Return the p-values of chi-squared uniformity tests by symbol and by symbol class.

    The per-symbol counts are sparse for short tokens, but the per-class test can still detect
    natural-language words from their vowel and case frequencies.
    """
    n = len(token)
    alphabet_size = len(ALPHABETS[encoding])
    symbol_counts = Counter(token)
    class_counts = Counter()
    class_sizes = _CLASS_SIZES[encoding]
    for symbol, count in symbol_counts.items():
        class_counts[_symbol_class(symbol)] += count
    symbol_chi2 = (
        alphabet_size / n * sum(count**2 for count in symbol_counts.values()) - n
    )
    class_chi2 = (
        alphabet_size
        / n
        * sum(count**2 / class_sizes[key] for key, count in class_counts.items())
        - n
    )
    return chi_squared_tail(symbol_chi2, alphabet_size - 1), chi_squared_tail(
        class_chi2, len(class_sizes) - 1
    )


def runs_p_value(values: list[int], alphabet_size: int) -> float:
    """Return the p-value of a two-sided runs test on the lower and upper halves of the alphabet."""
    n_pairs = len(values) - 1
    n_transitions = sum(
        (2 * a < alphabet_size) != (2 * b < alphabet_size)
        for a, b in itertools.pairwise(values)
    )
    return chi_squared_tail((2 * n_transitions - n_pairs) ** 2 / n_pairs, 1)


def serial_correlation_p_value(values: list[int]) -> float:
    """Return the p-value of a two-sided test for lag-1 autocorrelation."""
    n, mean = len(values), sum(values) / len(values)
    centred = [value - mean for value in values]
    sum_of_squares = sum(value * value for value in centred)
    if not sum_of_squares:
        return 0.0
    correlation = sum(a * b for a, b in itertools.pairwise(centred)) / sum_of_squares
    return chi_squared_tail(
        (correlation + 1 / n) ** 2 * n * n * (n - 1) / (n - 2) ** 2, 1
    )


def chi_squared_tail(statistic: float, dof: int) -> float:
    """Return P(X >= ``statistic``) for a chi-squared variable X with ``dof`` degrees of freedom."""
    if statistic <= 0 or not dof:
        return 1.0
    half = statistic / 2
    exponents = (k / 2 for k in range(dof % 2, dof, 2))
    terms = (
        math.exp(a * math.log(half) - half - math.lgamma(a + 1)) for a in exponents
    )
    return min(sum(terms) + dof % 2 * math.erfc(math.sqrt(half)), 1.0)
