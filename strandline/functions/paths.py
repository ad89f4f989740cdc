"""Column expressions for parsing '/'-separated file paths."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    left,
    length,
    regexp_extract,
    regexp_replace,
    substring_index,
    url_decode,
)

from strandline.functions.columns import replace_all

# Non-splittable compression formats: each file must be read from the start by a single task.
UNSPLITTABLE_SUFFIXES = (".gz", ".zst", ".lz4", ".snappy", ".deflate")


def file_name(path: Column) -> Column:
    """Return the text after the last '/'."""
    return substring_index(path, "/", -1)


def parent_folder(path: Column) -> Column:
    """Return the text before the last '/', or '' if there is none."""
    return left(path, length(path) - length(file_name(path)) - 1)


def extension(path: Column) -> Column:
    """Return the text after the last dot in the file name, or '' if there is none."""
    return regexp_extract(path, r"\.([^./]*)\z", 1)


def uri_to_path(uri: Column) -> Column:
    """Convert a file URI to a Hadoop path, decoding percent escapes and dropping an empty authority."""
    decoded = url_decode(replace_all(uri, {"+": "%2B"}))
    return regexp_replace(decoded, r"\A(\w+):///", "$1:/")
