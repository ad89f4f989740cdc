"""Character-level column expressions for DNA and protein sequences."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    octet_length,
    regexp_extract,
    reverse,
    rtrim,
    substring,
    transform,
    translate,
    upper,
    when,
)

from strandline.functions.columns import bind, replace_all


def _leading_run_pattern(alphabet: str) -> str:
    char_class = "".join(f"\\x{{{ord(char):x}}}" for char in alphabet)
    return rf"\A[{char_class}]*+"


def contains_only(sequence: Column, alphabet: str) -> Column:
    """Check whether every character, including any trailing newline, is in ``alphabet``."""
    return sequence.rlike(_leading_run_pattern(alphabet) + r"\z")


def first_invalid_position(sequence: Column, alphabet: str) -> Column:
    """Return the 1-based position of the first character not in ``alphabet``, or null if none."""
    valid_length = F.length(regexp_extract(sequence, _leading_run_pattern(alphabet), 0))
    return when(valid_length < F.length(sequence), valid_length + 1).cast("bigint")


def count_letters(sequence: Column, letters: str) -> Column:
    """Count the characters of ``sequence`` that are in ``letters``, a small ASCII set."""
    remaining = replace_all(sequence, dict.fromkeys(letters, ""))
    return octet_length(sequence) - octet_length(remaining)


def ascii_upper(text: Column) -> Column:
    """Convert ASCII letters to upper case, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == F.length(text)
    translated = translate(text, ascii_lowercase, ascii_uppercase)
    return when(is_ascii, upper(text)).otherwise(translated)


def reverse_complement(dna: Column) -> Column:
    """Reverse-complement upper-case DNA; letters other than A, C, G and T are not complemented."""
    # Four ``replace`` passes over the bytes are several times faster than one ``translate``.
    return reverse(upper(replace_all(dna, {"A": "t", "C": "g", "G": "c", "T": "a"})))


def normalize_protein(protein: Column) -> Column:
    """Convert a protein sequence to upper case and strip trailing stop symbols."""
    return rtrim(upper(protein), lit("*"))


def cut(text_bytes: Column, start: Column, length: Column | int) -> Column:
    """Return ``length`` bytes from the 0-based ``start`` of binary-cast text, as a string.

    Slicing a string scans from the beginning on every call; slicing binary data does not.
    """
    return substring(text_bytes, start + 1, length).cast("string")


def extract_subsequences(sequence: Column, starts: Column, length: int) -> Column:
    """Extract fixed-length subsequences of an ASCII sequence at the 0-based ``starts``."""
    return bind(
        sequence.cast("binary"),
        lambda data: transform(starts, lambda start: cut(data, start, length)),
    )
