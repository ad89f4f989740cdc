"""Detect benchmark items in a corpus, even when their numbers, names or units were changed.

Implemented entirely with DataFrame operations:

1. Convert texts to templates: lowercase tokens, with a typed slot (placeholder) for each number,
   capitalised name and unit. "Tom ran 5 km" and "Ana ran 12 miles" have the same template.
2. Join the corpus to the benchmark on the hashes of template windows. An all-slot window would
   match any list of numbers, so it must match verbatim or be aligned with another match.
3. Group windows with the same document-to-item offset into an alignment. Its slots are consistent
   if each item value maps to a single value throughout, and distinct names stay distinct.
4. Report a leak when enough of an item is covered by verbatim windows, or by consistent
   alignments that contain a minimum number of plain words.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    get,
    initcap,
    least,
    lit,
    lower,
    min_by,
    posexplode,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    upper,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from strandline.functions.columns import bind, expand_struct_once
from strandline.llm.corpus import (
    join_results,
    select_with_doc_id,
    indices,
    text_or_empty,
)
from strandline.operators.sieve import apply_bloom_filter
from strandline.operators.skew import many_to_many_join
from strandline.workspace import materialize, stores_result

# Units of length, mass, volume, time, speed, data, temperature, percentage and currency.
UNITS = frozenset("""
    mm cm m km millimeter millimeters centimeter centimeters meter meters metre metres kilometer
    kilometers kilometre kilometres inch inches ft foot feet yd yard yards mi mile miles
    mg g kg gram grams kilogram kilograms oz ounce ounces lb lbs pound pounds ton tons tonne tonnes
    ml l liter liters litre litres gallon gallons cup cups pint pints quart quarts
    ms sec second seconds min minute minutes h hr hrs hour hours day days week weeks month months
    year years mph kph knots kb mb gb tb degree degrees celsius fahrenheit kelvin ° percent %
    cent cents dollar dollars euro euros yen rupee rupees usd eur gbp $ € £ ¥
    """.split())

NUMBER, NAME, UNIT = 1, 2, 3

_TOKEN_PATTERN = r"[\p{L}\p{M}]+|[0-9]+(?:[.,][0-9]+){0,8}|[%$€£¥°]"


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds that define a benchmark leak.

    Windows are ``window`` tokens long. A shorter item forms a single window, or is ignored if it
    has fewer than ``shortest_item`` tokens. A leak must cover at least ``enough_tokens`` of an
    item's tokens, or the fraction ``enough_share`` of them. An alignment's consistency is the
    fraction of its distinct replacements that conflict with no other, and must be at least
    ``min_consistency``. To match with changed values, the alignment as a whole must also contain
    ``min_words`` plain words. An unchanged capitalised word, such as the first word of a sentence,
    can count as one of them.
    """

    window: int = 8
    shortest_item: int = 5
    enough_tokens: int = 13
    enough_share: float = 0.8
    min_consistency: float = 0.9
    units: frozenset[str] = UNITS
    min_words: int = 3


@stores_result
def benchmark_leaks(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per document and leaked item of ``benchmark`` (``item_id``, ``text``).

    The columns are ``doc_id``, ``item_id``, the ``n_tokens`` matched, their ``coverage`` of the
    item, and whether any was ``reparameterised``. Null texts match nothing. Items that share an id
    are matched separately and reported once; a null id is reported as null.
    """
    item_windows_df = materialize(
        _benchmark_windows(benchmark, matching), "benchmark-windows"
    )
    widths = sorted(
        row[0] for row in item_windows_df.select(F.size("values")).distinct().collect()
    )
    hits_df = _document_windows(
        docs, widths or [matching.window], item_windows_df, matching.units
    )
    coverage_df = _compute_match_coverage(
        _match_windows(materialize(hits_df, "hit-windows"), item_windows_df), matching
    )
    coverage = col("n_tokens") / col("item.size")
    is_leak = (col("n_tokens") >= matching.enough_tokens) | (
        coverage >= matching.enough_share
    )
    best_match = F.max(
        struct("n_tokens", coverage.alias("coverage"), "reparameterised")
    ).alias("best")
    leaks_df = (
        coverage_df.where(is_leak).groupBy("doc_id", "item.item_id").agg(best_match)
    )
    return leaks_df.select("doc_id", "item_id", "best.*")


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add a ``contaminated`` flag and a ``leaks`` array of structs (see ``benchmark_leaks``).

    Existing columns with these names are replaced. Texts of any length are searched in full, and
    all matching items are listed, sorted by id. Rows with null or empty text or a null id are never
    flagged, nor is any row if the benchmark is empty. Duplicate rows all get the same result.
    """
    leaks_df = benchmark_leaks(docs, benchmark, matching)
    sorted_leaks = sort_array(collect_list(struct(*leaks_df.columns[1:]))).alias(
        "leaks"
    )
    flagged_df = leaks_df.groupBy("doc_id").agg(
        lit(True).alias("contaminated"), sorted_leaks
    )
    defaults = {"contaminated": lit(False), "leaks": array()}
    filled_columns = {
        name: coalesce(name, default) for name, default in defaults.items()
    }
    return join_results(docs, flagged_df).withColumns(filled_columns)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows of ``docs`` that leak a benchmark item, leaving the rest unchanged."""
    contaminated_ids_df = benchmark_leaks(docs, benchmark, matching).select("doc_id")
    return docs.join(contaminated_ids_df, "doc_id", "left_anti")


def build_template(text: Column, units: frozenset[str] = UNITS) -> Column:
    """Tokenise text into a struct of two arrays: each token's lowercase value and its code.

    The code is ``NUMBER``, ``NAME`` or ``UNIT`` for a slot, and a negative hash for a plain word.
    """

    def encode_token(token: Column, value: Column) -> Column:
        return (
            when(value.isin(*sorted(units)), UNIT)
            .when(value.between("0", ":"), NUMBER)
            .when((token != value) & (token != upper(token)), NAME)
            .otherwise(xxhash64(value).bitwiseOR(-(1 << 63)))
        )

    def to_template(tokens: Column) -> Column:
        return bind(
            transform(tokens, lambda token: lower(token)),
            lambda values: struct(
                values.alias("values"),
                zip_with(tokens, values, encode_token).alias("codes"),
            ),
        )

    return bind(regexp_extract_all(text, lit(_TOKEN_PATTERN), 0), to_template)


def _with_windows(templates_df: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Explode templates to one row per ``start``, with the ``window`` hash of ``width`` tokens.

    A window that is mostly slots gets a second row, hashed ``by_value``.
    """
    start = col("start")

    def aggregate_window(column: str, combine: Callable[..., Column]) -> Column:
        def combine_tokens(width: int) -> Column:
            return combine(*(col(column)[start + n] for n in range(width)))

        return coalesce(
            *(when(col("width") == width, combine_tokens(width)) for width in widths)
        )

    starts = explode(indices(F.size("codes") - col("width") + 1))
    n_words = aggregate_window(
        "codes", lambda *codes: sum((code < 0).cast("int") for code in codes)
    )
    hash_modes = when(_is_mostly_slots(), lit([False, True])).otherwise(lit([False]))
    values_hash = aggregate_window("values", xxhash64)
    codes_hash = aggregate_window("codes", xxhash64)
    window_hash = when(col("by_value"), values_hash).otherwise(codes_hash)
    return (
        templates_df.withColumn("start", starts)
        .withColumn("n_words", n_words)
        .withColumn("by_value", explode(hash_modes))
        .withColumn("window", zeroifnull(window_hash))
        .withColumn("is_blank", (col("n_words") == 0) & ~col("by_value"))
    )


def _is_mostly_slots() -> Column:
    return 2 * col("n_words") < col("width")


def _benchmark_windows(benchmark: DataFrame, matching: MatchConfig) -> DataFrame:
    # Names are detected by capitalisation, so also index each item in lowercase and title case.
    text = text_or_empty()
    case_variants = [text, lower(text), initcap(text)]
    spellings = posexplode(array(*case_variants)).alias("case", "spelling")
    items_df = benchmark.select("item_id", xxhash64(text).alias("version"), spellings)
    size = F.size("codes")
    templates_df = (
        items_df.select(
            "*", expand_struct_once(build_template(col("spelling"), matching.units))
        )
        .where(size >= matching.shortest_item)
        .withColumn("width", least(size, lit(matching.window)))
    )
    widths = range(min(matching.shortest_item, matching.window), matching.window + 1)
    # In title case every word looks like a name, and such a template would match any heading.
    is_heading = (
        (col("case") == len(case_variants) - 1) & _is_mostly_slots() & ~col("by_value")
    )
    non_heading_df = _with_windows(templates_df, widths).where(~is_heading)
    windows_df = non_heading_df.select(
        "window",
        struct("item_id", "version", size.alias("size")).alias("item"),
        "start",
        "is_blank",
        "case",
        *(
            F.slice(c, col("start") + 1, col("width")).alias(c)
            for c in ("values", "codes")
        ),
    )
    return windows_df.groupBy("window", "is_blank", "item", "start").agg(
        *(min_by(c, "case").alias(c) for c in ("values", "codes"))
    )


def _document_windows(
    docs: DataFrame,
    widths: Sequence[int],
    item_windows_df: DataFrame,
    units: frozenset[str],
) -> DataFrame:
    """Return corpus windows that may match the benchmark, Bloom-filtered before any shuffle."""
    templates_df = select_with_doc_id(
        docs, expand_struct_once(build_template(text_or_empty(), units))
    )
    windows_df = _with_windows(
        templates_df.withColumn("width", explode(lit(list(widths)))), widths
    )
    return apply_bloom_filter(
        windows_df, col("window"), item_windows_df.select("window")
    ).select(
        "window",
        "is_blank",
        "doc_id",
        col("start").alias("found_at"),
        F.slice("values", col("start") + 1, col("width")).alias("found"),
    )


def _match_windows(hits_df: DataFrame, item_windows_df: DataFrame) -> DataFrame:
    """Join windows on their hash; all-slot windows match only at offsets where others match."""
    is_blank = col("is_blank")
    offset = col("found_at") - col("start")
    non_blank_dfs = (
        df.where(~is_blank).drop("is_blank") for df in (hits_df, item_windows_df)
    )
    seeds_df = many_to_many_join(*non_blank_dfs, ["window"])
    blank_hits_df, blank_items_df = (
        df.where(is_blank).drop("is_blank") for df in (hits_df, item_windows_df)
    )
    alignments_df = seeds_df.select("doc_id", "item", offset.alias("offset")).distinct()
    candidates_df = many_to_many_join(alignments_df, blank_items_df, ["item"])
    aligned_df = candidates_df.withColumn(
        "found_at", col("offset") + col("start")
    ).drop("offset")
    return seeds_df.unionByName(
        aligned_df.join(blank_hits_df, ["doc_id", "found_at", "window"])
    )


def _compute_match_coverage(matches_df: DataFrame, matching: MatchConfig) -> DataFrame:
    """Count the tokens covered by verbatim or consistent windows, per document and item."""
    position = col("at")
    tokens_df = matches_df.withColumn("at", explode(indices(F.size("values")))).select(
        "doc_id",
        "item",
        (col("found_at") - col("start")).alias("offset"),
        (col("start") + position).alias("token"),
        (col("values") == col("found")).alias("is_verbatim"),
        col("codes")[position].alias("code"),
        col("values")[position].alias("old"),
        get("found", position).alias("new"),
    )

    def count_distinct_if(condition: Column, *columns: str) -> Column:
        return F.size(collect_set(when(condition, concat_ws(" ", *columns))))

    # Group size is bounded: an alignment has at most one row per token per window of one item.
    is_slot = col("code") > 0
    is_name = col("code") == NAME
    n_replacements = count_distinct_if(is_slot, "old", "new")
    n_split = n_replacements - count_distinct_if(is_slot, "old")
    n_merged = count_distinct_if(is_name, "old", "new") - count_distinct_if(
        is_name, "new"
    )
    is_consistent = (
        n_split + n_merged <= (1 - matching.min_consistency) * n_replacements + 1e-9
    )
    has_unchanged_name = bool_or(is_name & (col("old") == col("new"))).cast("int")
    is_valid = is_consistent & (
        count_distinct_if(~is_slot, "token") + has_unchanged_name >= matching.min_words
    )
    verbatim_tokens = collect_set(when(col("is_verbatim"), col("token")))
    alignments_df = tokens_df.groupBy("doc_id", "item", "offset").agg(
        when(is_valid, collect_set("token")).otherwise(verbatim_tokens).alias("tokens"),
        (is_valid & ~bool_and("is_verbatim")).alias("is_changed"),
    )
    grouped_tokens = alignments_df.withColumn("token", explode("tokens")).groupBy(
        "doc_id", "item"
    )
    return grouped_tokens.agg(
        F.size(collect_set("token")).cast("bigint").alias("n_tokens"),
        bool_or("is_changed").alias("reparameterised"),
    )
