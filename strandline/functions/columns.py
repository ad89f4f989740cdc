"""General helpers for string and array columns."""

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bit_xor,
    inline,
    length,
    lit,
    octet_length,
    replace,
    rtrim,
    sequence,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
    xxhash64,
)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``.

    Spark's subexpression elimination does not apply inside lambda bodies, so an expression
    referenced there would be recomputed for every array element.
    """
    return transform(array(value), lambda x: func(x))[0]


def expand_struct_once(struct_col: Column) -> Column:
    """Expand an expensive struct into columns with a generator, evaluating it once per row.

    The optimizer would inline a plain expression into every filter and column that references it.
    """
    return inline(array(struct_col))


def set_hash(column: Column | str) -> Column:
    """Aggregate distinct values into a 128-bit hash that identifies the set without collecting it."""
    return struct(*(bit_xor(xxhash64(lit(salt), column)) for salt in (0, 1)))


def drop_first(items: Column) -> Column:
    """Return the array without its first element."""
    return F.filter(items, lambda _, index: index > 0)


def split_literal(text: Column, separator: str) -> Column:
    """Split on a literal separator."""
    return split(text, re.escape(separator))


def substring_before(text: Column, separator: str) -> Column:
    """Return the text before the first separator, or the whole text if there is none."""
    return substring_index(text, separator, 1)


def substring_after(text: Column, separator: str) -> Column:
    """Return the text after the first separator, or '' if there is none."""
    return substr(text, length(substring_before(text, separator)) + len(separator) + 1)


def remove_prefix(text: Column, prefix: str) -> Column:
    """Remove one leading ``prefix``, if present."""
    return when(text.startswith(prefix), substr(text, lit(len(prefix) + 1))).otherwise(
        text
    )


def replace_all(text: Column, replacements: dict[str, str]) -> Column:
    """Apply literal replacements in order."""
    for old, new in replacements.items():
        text = replace(text, lit(old), lit(new))
    return text


def normalize_newlines(text: Column) -> Column:
    """Convert CRLF line endings to LF, leaving a lone CR unchanged."""
    return replace_all(text, {"\r\n": "\n"})


def lines_of(text: Column) -> Column:
    """Split LF-delimited text into lines, dropping trailing empty lines."""
    # Trimming scans the whole string, so skip it when there is no trailing newline.
    trimmed = when(text.endswith("\n"), rtrim(text, lit("\n"))).otherwise(text)
    return split(trimmed, "\n")


def count_newlines(text: Column) -> Column:
    """Count the LF characters in the text."""
    return octet_length(text) - octet_length(replace_all(text, {"\n": ""}))


def indices_where(items: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the indices of a non-empty array for which ``predicate(index)`` is true."""
    return F.filter(
        sequence(lit(0), array_size(items) - 1), lambda index: predicate(index)
    )
