"""Column expressions for parsing GenBank feature tables, locations and qualifiers.

Input must have LF line endings. The patterns use possessive quantifiers so that Java's regex
engine neither backtracks nor recurses on long values.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_prepend,
    array_size,
    coalesce,
    concat,
    concat_ws,
    element_at,
    flatten,
    get,
    length,
    lit,
    map_from_entries,
    map_keys,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    upper,
    when,
)

from strandline.functions.columns import (
    substring_after,
    substring_before,
    bind,
    replace_all,
    drop_first,
)
from strandline.functions.letters import cut, reverse_complement

# A feature table extends from its header to the next unindented line.
_FEATURE_TABLE = r"(?:\A|\n)FEATURES((?:[^\n]++|\n(?![^ \n]))*+)"
_DNA_AFTER_TABLE = r"(?=(?:\nORIGIN[^\n]*+((?:[^\n]++|\n(?!//))*+))?)"
_FEATURE_START = r"\n {5}(?=[^ \n])"
# A qualifier extends to the next line that starts with '/' outside double quotes.
_QUALIFIER = r'\n ++/((?:[^"\n]++|"[^"]*+"?|\n(?! *+/))*+)'
_ACCESSION = r"([A-Za-z0-9_.]++):"
_NUMBER = r"[0-9]+"

_OPENER = r"(?:join|order|complement)\("
_RANGE = r"[0-9]++(?:\.\.[0-9]++)?+"
_NESTED_RANGE = rf"(?:{_OPENER})*+{_RANGE}\)*+"


def extract_feature_tables(text: Column) -> Column:
    """Extract the text of every feature table in a file."""
    return regexp_extract_all(text, lit(_FEATURE_TABLE), 1)


def extract_origin_sequences(text: Column) -> Column:
    """Extract the upper-case ORIGIN sequence directly after each feature table, or '' if absent."""
    origins = regexp_extract_all(text, lit(_FEATURE_TABLE + _DNA_AFTER_TABLE), 2)
    return transform(
        origins, lambda origin: upper(regexp_replace(origin, "[^A-Za-z]+", ""))
    )


def features_of(table: Column) -> Column:
    """Split a feature table into one string per feature, each starting with the feature type."""
    return drop_first(split(table, _FEATURE_START))


def feature_type(feature: Column) -> Column:
    """Extract a feature's type, which is its first word."""
    return regexp_extract(feature, r"\A[^ \n]*+", 0)


def location(feature: Column) -> Column:
    """Extract a feature's location with line breaks and spaces removed."""
    raw_location = regexp_extract(feature, r"\A[^ \n]*+((?:[^\n]++|\n(?! *+/))*+)", 1)
    return replace_all(raw_location, {" ": "", "\n": ""})


def _strip_accessions(text: Column) -> Column:
    return regexp_replace(text, _ACCESSION, "")


def _extract_numbers(text: Column) -> Column:
    return regexp_extract_all(text, lit(_NUMBER), 0).try_cast("array<bigint>")


def _parse_bounds(text: Column, is_between_bases: Column) -> Column:
    """Parse 0-based, half-open bounds; a site between two bases becomes an empty interval."""
    return bind(
        _extract_numbers(text),
        lambda numbers: struct(
            when(is_between_bases, get(numbers, 0))
            .otherwise(array_min(numbers) - 1)
            .alias("start"),
            when(is_between_bases, get(numbers, 0))
            .otherwise(array_max(numbers))
            .alias("end"),
        ),
    )


def outer_bounds(location_text: Column) -> Column:
    """Return ``start`` and ``end`` spanning a location's ranges; both null without coordinates."""
    return bind(
        _strip_accessions(location_text),
        lambda stripped: _parse_bounds(
            stripped, stripped.rlike(rf"\A{_NUMBER}\^{_NUMBER}\z")
        ),
    )


def _strand_after(text: Column) -> Column:
    """Return -1 if ``text`` has an odd number of unclosed ``complement(`` operators, else 1."""

    def apply_token(stack: Column, token: Column) -> Column:
        current_strand = coalesce(get(stack, 0), lit(1))
        nested_strand = when(token == "(", current_strand).otherwise(-current_strand)
        return when(token == ")", drop_first(stack)).otherwise(
            array_prepend(stack, nested_strand)
        )

    tokens = regexp_extract_all(text, lit(r"complement\(|[()]"), 0)
    strand_stack = aggregate(tokens, array().cast("array<int>"), apply_token)
    return coalesce(get(strand_stack, 0), lit(1))


def location_parts(location_text: Column) -> Column:
    """Parse each comma-separated part into ``accession``, ``bounds``, ``strand`` and ``is_open``."""

    def parse_part(part: Column, index: Column) -> Column:
        stripped = _strip_accessions(part)
        preceding_parts = array_join(F.slice(split(location_text, ","), 1, index), ",")
        prefix = concat_ws(
            ",", preceding_parts, regexp_extract(stripped, r"\A[^0-9]*+", 0)
        )
        return struct(
            nullif(regexp_extract(part, _ACCESSION, 1), lit("")).alias("accession"),
            _parse_bounds(stripped, part.contains("^")).alias("bounds"),
            _strand_after(prefix).alias("strand"),
            part.rlike("[<>]").alias("is_open"),
        )

    return transform(split(location_text, ","), parse_part)


def extract_location_sequence(location_text: Column, dna_bytes: Column) -> Column:
    """Extract the sequence at a location from its record's DNA (cast to binary).

    ``join``, ``order`` and ``complement`` may nest to any depth. Returns null for any other
    syntax, for a range in another accession, and for a reversed or out-of-bounds range.
    """

    def make_frame(opener: Column, bases: Column) -> Column:
        return struct(opener.alias("opener"), bases.alias("letters"))

    def append_bases(stack: Column, bases: Column) -> Column:
        top = make_frame(stack[0].opener, concat(stack[0].letters, bases))
        return array_prepend(drop_first(stack), top)

    def extract_range(endpoints: Column) -> Column:
        first = endpoints[0]
        last = element_at(endpoints, -1)
        in_bounds = (first >= 1) & (first <= last) & (last <= length(dna_bytes))
        return when(in_bounds, cut(dna_bytes, first - 1, last - first + 1))

    def apply_token(stack: Column, token: Column) -> Column:
        """Update the stack (one frame per open parenthesis, innermost first); null after an error."""
        opener, bases = stack[0].opener, stack[0].letters
        frame_result = when(
            opener == "complement(", reverse_complement(bases)
        ).otherwise(bases)
        return (
            when(token == ",", when(opener.isin("join(", "order("), stack))
            .when(
                token == ")",
                when(opener != "", append_bases(drop_first(stack), frame_result)),
            )
            .when(token.endswith("("), array_prepend(stack, make_frame(token, lit(""))))
            .otherwise(
                append_bases(stack, bind(_extract_numbers(token), extract_range))
            )
        )

    normalized = replace_all(location_text, {"<": "", ">": ""})
    sequence = aggregate(
        regexp_extract_all(normalized, lit(f"{_OPENER}|{_RANGE}|[,)]"), 0),
        array(make_frame(lit(""), lit(""))).cast(
            "array<struct<opener:string,letters:string>>"
        ),
        apply_token,
        lambda stack: when(array_size(stack) == 1, stack[0].letters),
    )
    return when(
        normalized.rlike(rf"\A{_NESTED_RANGE}(?:,{_NESTED_RANGE})*+\z"), sequence
    )


def _parse_qualifier(text: Column) -> Column:
    name = substring_before(text, "=")
    raw_value = substring_after(text, "=")
    unquoted = regexp_replace(raw_value, r'\A"|"\z', "")
    value = when(
        raw_value.startswith('"'), replace_all(unquoted, {'""': '"'})
    ).otherwise(raw_value)
    normalized = when(name == "translation", replace_all(value, {" ": ""})).otherwise(
        value
    )
    return struct(name.alias("key"), normalized.alias("value"))


def parse_qualifiers(feature: Column) -> Column:
    """Parse qualifiers into a map from name to values in source order; a flag has the value ''."""

    def group_by_name(entries: Column) -> Column:
        def collect_values(name: Column) -> Column:
            return struct(
                name, F.filter(entries, lambda entry: entry.key == name).value
            )

        return map_from_entries(transform(array_distinct(entries.key), collect_values))

    raw_qualifiers = regexp_extract_all(feature, lit(_QUALIFIER), 1)
    lines = transform(
        raw_qualifiers, lambda text: rtrim(regexp_replace(text, r" *+\n[ \n]*+", " "))
    )
    return bind(transform(lines, _parse_qualifier), group_by_name)


def qualifier_values(name: str) -> Column:
    """Return a qualifier's non-null values from ``feature_qualifiers``, or null if it is absent."""
    return array_compact(try_element_at("feature_qualifiers", lit(name)))


def first_qualifier(name: str) -> Column:
    """Return a qualifier's first non-null value from ``feature_qualifiers``."""
    return get(qualifier_values(name), 0)


def format_qualifiers(qualifiers: Column) -> Column:
    """Format qualifiers for reports as ``name=value`` lines, sorted by name."""

    def format_lines(name: Column) -> Column:
        return transform(qualifiers[name], lambda value: concat(name, lit("="), value))

    names = sort_array(map_keys(qualifiers))
    return array_join(flatten(transform(names, format_lines)), "\n")
