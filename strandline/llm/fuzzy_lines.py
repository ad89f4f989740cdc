"""Fuzzy line deduplication across a corpus, using only DataFrame operations.

1. Normalise each line to its lower-case words, ignoring case, punctuation and spacing. Lines that
   are equal after normalisation are treated as one.
2. Compute a MinHash sketch of each line's character n-grams. Lines share a bucket if an LSH band
   of their sketches matches, or if they differ only in digits and short words.
3. Link candidate pairs within a bucket if their edit similarity meets the threshold.
4. Keep the first occurrence in each connected component.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_intersect,
    array_join,
    array_union,
    bit_count,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    encode,
    explode,
    floor,
    get,
    greatest,
    inline,
    lag,
    levenshtein,
    lit,
    log,
    lower,
    map_from_entries,
    min_by,
    octet_length,
    pmod,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    repeat,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    trim,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from strandline.functions.columns import bind, expand_struct_once
from strandline.llm.corpus import (
    join_results,
    select_with_doc_id,
    indices,
    unique_column_name,
    with_struct_fields,
    join_texts,
)
from strandline.llm.edits import (
    edit_distance_lower_bound,
    edit_distance_upper_bound,
    ends_within_edit_distance,
    within_edit_distance,
)
from strandline.llm.linking import linked_groups
from strandline.operators.layout import fan_out
from strandline.operators.sieve import apply_bloom_filter
from strandline.operators.skew import join_with_full_parallelism, salted_join
from strandline.workspace import (
    materialize,
    materialize_with_count,
    release,
    stores_result,
)

# Listing a-z first avoids a Unicode category lookup for most characters.
_WORD_PATTERN = r"[a-z\p{L}\p{M}\p{N}]++"
_PHRASE_PATTERN = f"{_WORD_PATTERN}(?: {_WORD_PATTERN})*+"
_PARTS, _HASHES_PER_PART = 4, 16
_N_BANDS = 32
_BUCKET_KEYS = ["outline", *(f"band_{n}" for n in range(_N_BANDS))]
_SKETCH_COLUMNS = [f"sketch_{n}" for n in range(_PARTS)]
_MAX_BIGRAM_LINE_LENGTH = 20
_SHORT_LINE_LENGTH = 64
_MIN_OUTLINE_LENGTH = 12
_LINES_PER_BUCKET = 2048
_MIN_MEASURED_CORE_SIZE = 4
_LINES_PER_TILE, _LINES_PER_BLOCK = 128, 256
_ENTRIES_PER_PASS = 4_000_000
_LEAST_KEYS_PER_PASS = 3


def dedupe_lines(docs: DataFrame, min_similarity: float = 0.85) -> DataFrame:
    """Deduplicate similar lines, keeping the first of each group by ``doc_id`` and position.

    Two lines are linked if their edit distance after normalisation is at most
    ``1 - min_similarity`` times the longer length. Every link is verified, but candidates come from
    sketches, which can miss a pair whose letters differ in so many places that half of its n-grams
    differ. Lines are split on LF. Lines without a letter or digit and null texts are always kept.

    Replaces ``text`` with the remaining lines and adds ``n_lines`` and ``n_removed``, overwriting
    existing columns with those names. Both count only lines with a letter or digit, so they are
    equal when no such line remains. Duplicate rows all get the same text, rows with a null id keep
    their text, lines of any length are compared in full, and empty input gives empty output.
    """
    result_df = _with_dedup_result(docs, min_similarity)
    return with_struct_fields(result_df, col("text"), "text", "n_lines", "n_removed")


def drop_repeated_lines(docs: DataFrame, min_similarity: float = 0.85) -> DataFrame:
    """Like ``dedupe_lines``, but omit the counts and drop documents that lose all their lines."""
    result_df = _with_dedup_result(docs, min_similarity)
    result = col("text")
    all_lines_removed = (result.n_removed > 0) & (result.n_removed == result.n_lines)
    return result_df.where(~all_lines_removed).withColumn("text", result.text)


def line_fingerprints(docs: DataFrame, min_similarity: float = 0.85) -> DataFrame:
    """Return each distinct line's first ``doc_id`` and ``line_no``, bucket keys and sketch.

    Each part of a line's n-grams yields 16 MinHash values, and the sketch stores four bits of each.
    An LSH band takes one hash from each part, and any two bands share at most one hash.
    """
    line_columns = ["content", "doc_id", "line_no", "n", "length", "short", "outline"]
    shifts = range(0, 4 * _HASHES_PER_PART, 4)
    part = col("part")
    rotated = (
        shiftleft("gram", k).bitwiseOR(shiftrightunsigned("gram", -k)) for k in shifts
    )
    min_hashes = array(*map(F.min, rotated)).alias("least")
    parts = (
        _explode_line_ngrams(docs, min_similarity)
        .groupBy(*line_columns, "part")
        .agg(min_hashes)
    )

    def band_hash(band_index: int) -> Column:
        stride, offset = divmod(band_index, _HASHES_PER_PART)
        return F.hash(
            bit_xor(get("least", (offset + stride * part) % _HASHES_PER_PART))
        )

    nibbles = (shiftleft(get("least", k // 4).bitwiseAND(15), k) for k in shifts)
    packed = reduce(lambda acc, nibble: acc.bitwiseOR(nibble), nibbles)
    sketch = (zeroifnull(F.max(when(part == n, packed))) for n in range(_PARTS))
    columns = zip(
        [*map(band_hash, range(_N_BANDS)), *sketch], _BUCKET_KEYS[1:] + _SKETCH_COLUMNS
    )
    sketches = parts.groupBy(*line_columns).agg(
        *(value.alias(name) for value, name in columns)
    )
    return sketches.drop("content", "n")


def _explode_line_ngrams(docs: DataFrame, min_similarity: float) -> DataFrame:
    """Explode each distinct line into character n-grams; short lines keep their text in ``short``.

    Longer lines share more n-grams by chance, so ``n`` grows by one whenever the length triples. A
    line is shingled with its own ``n`` and with that of any longer line it could be similar to.
    """
    lines = select_with_doc_id(
        docs, posexplode(split("text", "\n")).alias("line_no", "line")
    )
    words = _normalize_line(col("line")).alias("words")
    normalized = lines.select(
        "doc_id", "line_no", expand_struct_once(struct(words))
    ).where(col("words") != "")
    distinct_lines = normalized.groupBy(xxhash64("words").alias("content")).agg(
        F.min(struct("doc_id", "line_no", "words")).alias("first")
    )

    def ngram_size(length: Column) -> Column:
        return 2 + greatest(
            ceil(log(3.0, length / _MAX_BIGRAM_LINE_LENGTH)), lit(0)
        ).cast("int")

    words = col("first.words")
    length = col("length")
    n = col("n")
    padding = repeat(lit("\n"), n - 1)
    features = struct(
        F.length(words).alias("length"),
        when(F.length(words) <= _SHORT_LINE_LENGTH, words).alias("short"),
        F.hash(_outline_key(words)).alias("outline"),
    )
    # UTF-32 is fixed-width, so an n-gram can be sliced without scanning the preceding characters.
    encoded = encode(concat(padding, words, padding), "UTF-32")
    # N-grams are hash-partitioned across the parts. If there are few, every part gets all of them.
    has_few_ngrams = n <= 3
    ngram_hash = xxhash64("turn", substring("characters", 4 * col("at") + 1, 4 * n))
    part = when(has_few_ngrams, col("turn")).otherwise(pmod(F.hash("gram"), _PARTS))
    return (
        distinct_lines.select(
            "content",
            "first",
            "first.doc_id",
            "first.line_no",
            expand_struct_once(features),
        )
        .withColumn("reach", floor(length / max(min_similarity, 1e-3) + 1e-6))
        .withColumn(
            "n", explode(sequence(ngram_size(length), ngram_size(col("reach"))))
        )
        .withColumn("characters", explode(array(encoded)))
        .withColumn("turn", explode(indices(when(has_few_ngrams, _PARTS).otherwise(1))))
        .withColumn("at", explode(indices(length + n - 1)))
        .withColumn("gram", ngram_hash)
        .withColumn("part", part)
    )


def _outline_key(words: Column) -> Column:
    """Strip digits and then short words from a line, falling back if too little text remains."""
    no_digits = regexp_replace(words, "[0-9]+", "")
    long_words = regexp_replace(concat(lit(" "), no_digits), " [a-z]{0,3}+(?![^ ])", "")

    def choose_key(stripped: Column) -> Column:
        fallback = when(trim(no_digits) != "", no_digits).otherwise(words)
        return when(octet_length(stripped) >= _MIN_OUTLINE_LENGTH, stripped).otherwise(
            fallback
        )

    return bind(long_words, choose_key)


def _normalize_line(line: Column) -> Column:
    return array_join(regexp_extract_all(lower(line), lit(_PHRASE_PATTERN), 0), " ")


def _line_position() -> Column:
    return struct("doc_id", "line_no")


def _with_dedup_result(docs: DataFrame, min_similarity: float) -> DataFrame:
    """Replace ``text`` with a struct of the deduplicated text and its line counts."""
    if not 0 <= min_similarity <= 1:
        raise ValueError("need a similarity from 0 to 1")
    line_numbers_col = unique_column_name(docs, "line_numbers")
    joined = join_results(
        docs, _surviving_lines(docs, min_similarity).toDF("doc_id", line_numbers_col)
    )
    result = bind(
        split("text", "\n"), lambda lines: _rebuild_text(lines, col(line_numbers_col))
    )
    # The generator ensures the result is evaluated once, however many filters and columns use it.
    return joined.withColumn("text", explode(array(result))).drop(line_numbers_col)


@stores_result
def _surviving_lines(docs: DataFrame, min_similarity: float) -> DataFrame:
    """Return the numbers of the lines that are first in their group, per document that has any."""

    def collect_line_numbers(lines: DataFrame, name: str) -> DataFrame:
        by_document = (
            lines.select("doc_id", "line_no").repartition("doc_id").groupBy("doc_id")
        )
        return by_document.agg(collect_set("line_no").alias(name))

    sketches, n_lines = materialize_with_count(
        line_fingerprints(docs, min_similarity), "sketches"
    )
    first_occurrences = materialize(
        collect_line_numbers(sketches, "first"), "distinct-lines"
    )
    members = _with_near_neighbour(sketches, min_similarity, n_lines)
    release(sketches)
    normalized_lines = materialize(_load_normalized_lines(members, docs), "line-words")

    def find_links(tiles: DataFrame) -> DataFrame:
        core_links = _similar(
            _core_candidate_pairs(tiles, normalized_lines, min_similarity),
            min_similarity,
        )
        core_links = materialize(core_links.distinct(), "core-links")
        pairs = _near_pairs(tiles, core_links, normalized_lines, min_similarity)
        return core_links.union(
            _similar(_prefilter_by_ends(pairs, min_similarity), min_similarity)
        )

    def find_initial_links(tiles: DataFrame) -> DataFrame:
        return _similar(
            _near_neighbours(tiles, normalized_lines, min_similarity), min_similarity
        )

    duplicates = linked_groups(
        members, find_links, _LINES_PER_TILE, _LINES_PER_BLOCK, find_initial_links
    )
    removed = collect_line_numbers(duplicates.select("node.*"), "gone")
    retained = coalesce(array_except("first", "gone"), "first").alias("line_numbers")
    return first_occurrences.join(removed, "doc_id", "left").select("doc_id", retained)


def _max_edit_distance(longer: Column, min_similarity: float) -> Column:
    return floor(longer * (1 - min_similarity) + 1e-9).cast("int")


def _sketch_distance() -> Column:
    """Count the hashes that differ between the sketches of two lines."""

    def count_mismatches(name: str) -> Column:
        bits = col(name).bitwiseXOR(col(f"other_{name}"))
        for shift in (1, 2):
            bits = bits.bitwiseOR(shiftright(bits, shift))
        return bit_count(bits.bitwiseAND(0x1111111111111111))

    return sum(map(count_mismatches, _SKETCH_COLUMNS))


def _is_candidate_pair(min_similarity: float) -> Column:
    """Return whether two lines qualify for an edit distance check. Short ones are checked here."""
    # Expected Jaccard similarity of the 4-grams if all allowed edits occur at random positions.
    jaccard = min_similarity**4 / (2 - min_similarity**4)
    sketches_match = _sketch_distance() <= round(
        _PARTS * _HASHES_PER_PART * (1 - jaccard) * 15 / 16
    )
    max_edits = _max_edit_distance(greatest("length", "other_length"), min_similarity)
    return (
        (sketches_match | (col("outline") == col("other_outline")))
        & (F.abs(col("length") - col("other_length")) <= max_edits)
        & coalesce(levenshtein("short", "other_short") <= max_edits, lit(True))
    )


def _prefix_other_columns(rows: DataFrame, *exclude: str) -> DataFrame:
    return rows.toDF(
        *(name if name in exclude else f"other_{name}" for name in rows.columns)
    )


@stores_result
def _with_near_neighbour(
    sketches: DataFrame, min_similarity: float, n_lines: int
) -> DataFrame:
    """Return the lines in each bucket that form a candidate pair with another line.

    Bucket sizes are counted from the keys alone, to avoid shuffling lines to singleton buckets.
    Oversized buckets are split into blocks, and only lines without a match in their own block probe
    the other blocks. Large inputs are joined on a few keys at a time to limit disk usage. None of
    these optimisations changes which lines are linked.
    """
    feature_columns = ["length", "short", "outline", *_SKETCH_COLUMNS]
    entry_keys = ["bucket", "doc_id", "line_no"]
    is_oversized = col("n_blocks").isNotNull()

    def batch_keys(entries_per_key: int) -> list[range]:
        step = max(_ENTRIES_PER_PASS // max(entries_per_key, 1), _LEAST_KEYS_PER_PASS)
        key_indices = range(len(_BUCKET_KEYS))
        return [key_indices[start : start + step] for start in key_indices[::step]]

    def explode_buckets(key_indices: range) -> DataFrame:
        buckets = (
            shiftleft(col(_BUCKET_KEYS[n]).cast("bigint"), 8) + n for n in key_indices
        )
        lines = sketches.withColumn("buckets", array(*buckets))
        return lines.withColumn("bucket", explode("buckets")).select(
            *entry_keys, *feature_columns
        )

    def find_shared_buckets(key_indices: range) -> DataFrame:
        bucket_sizes = explode_buckets(key_indices).groupBy("bucket").count()
        return materialize(bucket_sizes.where("count > 1"), "shared-buckets")

    shared_buckets = reduce(
        DataFrame.unionByName, map(find_shared_buckets, batch_keys(n_lines))
    )
    n_entries = shared_buckets.agg(zeroifnull(F.sum("count"))).first()[0]
    block_counts = shared_buckets.select(
        "bucket", ceil(col("count") / _LINES_PER_BUCKET).alias("n_blocks")
    )
    oversized, n_oversized = materialize_with_count(
        block_counts.where("n_blocks > 1"), "crowded-buckets"
    )

    def assign_blocks(key_indices: range) -> DataFrame:
        buckets = shared_buckets.where(
            col("bucket").bitwiseAND(255).between(key_indices[0], key_indices[-1])
        )
        entries = apply_bloom_filter(
            explode_buckets(key_indices),
            xxhash64("bucket"),
            buckets.select(xxhash64("bucket")),
        )
        with_block_counts = salted_join(entries, oversized, ["bucket"], "left")
        return with_block_counts.withColumn(
            "block", zeroifnull(pmod(xxhash64(*entry_keys), "n_blocks"))
        )

    def filter_matched(
        left: DataFrame, right: DataFrame, skip_check: Column | bool
    ) -> DataFrame:
        # Identical sides reuse one shuffle, as the generator stops Spark pushing the join below it.
        join_keys = ["bucket", "block"]
        barrier = {"line_no": explode(array("line_no"))}
        left, right = (
            fan_out(side, *join_keys).withColumns(barrier) for side in (left, right)
        )
        same = {
            name: col(name) == col(f"other_{name}") for name in [*entry_keys, "block"]
        }
        is_match = skip_check | (
            ~(same["doc_id"] & same["line_no"]) & _is_candidate_pair(min_similarity)
        )
        join_condition = same["bucket"] & same["block"] & coalesce(is_match, lit(False))
        matched = left.join(
            _prefix_other_columns(right).hint("merge"), join_condition, "left_semi"
        )
        return materialize(matched, "near-lines")

    # Oversized buckets pass through unfiltered, which avoids rescanning all lines to find them.
    both_oversized = col("other_n_blocks").isNotNull() & is_oversized
    batches = map(assign_blocks, batch_keys(n_entries // len(_BUCKET_KEYS)))
    candidates = reduce(
        DataFrame.unionByName,
        (filter_matched(df, df, both_oversized) for df in batches),
    )
    if n_oversized:
        skewed_lines = candidates.where(is_oversized)
        in_block = filter_matched(skewed_lines, skewed_lines, False)
        other_blocks = explode(
            sequence(col("block") + 1, col("block") + col("n_blocks") - 1)
        )
        probes = skewed_lines.join(in_block, entry_keys, "left_anti").withColumn(
            "block", other_blocks
        )
        probes = probes.withColumn("block", col("block") % col("n_blocks"))
        cross_block = (
            filter_matched(probes, skewed_lines, False).drop("block").distinct()
        )
        candidates = (
            candidates.where(~is_oversized)
            .unionByName(in_block)
            .drop("block")
            .unionByName(cross_block)
        )
    return candidates.select(
        "bucket", _line_position().alias("node"), *feature_columns, lit(1).alias("load")
    )


def _load_normalized_lines(members: DataFrame, docs: DataFrame) -> DataFrame:
    """Load the normalised ``words`` of each ``node``. Only these candidate lines are reread."""
    line_numbers = (
        members.select("node.*")
        .groupBy("doc_id")
        .agg(collect_set("line_no").alias("lines"))
    )
    texts = join_texts(line_numbers, docs)

    def extract_lines(lines: Column) -> Column:
        return transform(
            "lines", lambda n: struct(n.alias("line_no"), get(lines, n).alias("line"))
        )

    lines = texts.select("doc_id", inline(bind(split("text", "\n"), extract_lines)))
    words = _normalize_line(col("line")).alias("words")
    distinct_lines = lines.select("doc_id", "line_no", words).distinct()
    return distinct_lines.select(_line_position().alias("node"), "words")


def _near_neighbours(
    tiles: DataFrame, wording: DataFrame, min_similarity: float
) -> DataFrame:
    """Pair each line with its predecessor in each tile and keep its nearest candidate pair."""
    tiles = tiles.drop("bucket", "load", "component")
    other = struct(*(col(name).alias(f"other_{name}") for name in tiles.columns))
    previous = lag(other).over(Window.partitionBy("tile").orderBy("node"))
    pairs = (
        fan_out(tiles, "tile").withColumn("before", previous).select("*", "before.*")
    )
    components = {"component": col("node"), "other_component": col("other_node")}
    return _select_nearest_pairs(pairs.withColumns(components), wording, min_similarity)


def _core_candidate_pairs(
    tiles: DataFrame, wording: DataFrame, min_similarity: float
) -> DataFrame:
    """Return at most one pair per line outside a large core, sampling one core line per tile."""
    large_core_tiles = tiles.where(col("core_load") >= _MIN_MEASURED_CORE_SIZE)
    sampled_line = min_by(
        struct(*large_core_tiles.columns), xxhash64("tile", "node")
    ).alias("line")
    samples = (
        large_core_tiles.where(col("component") == col("core"))
        .groupBy("tile")
        .agg(sampled_line)
    )
    pairs = large_core_tiles.where("is_lower").join(
        _prefix_other_columns(samples.select("line.*"), "tile"), "tile"
    )
    return _select_nearest_pairs(pairs, wording, min_similarity)


def _select_nearest_pairs(
    all_pairs: DataFrame, wording: DataFrame, min_similarity: float
) -> DataFrame:
    """Select each node's candidate pair with the lowest sketch distance and attach both texts."""
    nearest = F.min(struct(_sketch_distance(), "other_node", "other_component")).alias(
        "nearest"
    )
    pairs = (
        all_pairs.where(_is_candidate_pair(min_similarity))
        .groupBy("node", "component")
        .agg(nearest)
    )
    pairs = pairs.select(
        "node", "component", "nearest.other_node", "nearest.other_component"
    )
    pairs = materialize(pairs, "near-pairs")
    with_words = salted_join(pairs, wording, ["node"])
    with_words = salted_join(
        with_words, _prefix_other_columns(wording), ["other_node"], probe=pairs
    )
    return fan_out(with_words, "node", "other_node")


def _core_distance_bounds(
    tiles: DataFrame, wording: DataFrame, min_similarity: float
) -> DataFrame:
    """Bound each node's edit distance to the first line of each large core in its buckets.

    Returns a map per ``node``: an upper bound if it is inside the core, otherwise a lower bound.
    """
    large_core_tiles = tiles.where(col("core_load") >= _MIN_MEASURED_CORE_SIZE)
    node_cores = materialize(
        large_core_tiles.select("node", "component", "core").distinct(), "cores"
    )
    with_words = node_cores.join(wording, "node")
    with_words = salted_join(
        with_words, wording.toDF("core", "core_words"), ["core"], probe=node_cores
    )
    texts = col("words"), col("core_words")
    max_edits = _max_edit_distance(F.length("words"), min_similarity)
    bound = when(col("component") == col("core"), edit_distance_upper_bound(*texts))
    bound = bound.otherwise(edit_distance_lower_bound(*texts, max_edits, 3 * max_edits))
    # Duplicate document ids can give a node several texts, in which case no single bound is valid.
    unique_bound = when(count("*") == 1, F.max(bound)).alias("gap")
    bounds = fan_out(with_words, "node").groupBy("node", "core").agg(unique_bound)
    bounds_by_core = map_from_entries(collect_list(struct("core", "gap")))
    return bounds.groupBy("node").agg(bounds_by_core.alias("gaps"))


def _near_pairs(
    tiles: DataFrame, to_cores: DataFrame, wording: DataFrame, min_similarity: float
) -> DataFrame:
    """Return each candidate pair from different components once, with both texts.

    Lines that share a passage can all be candidates without being similar, so their pairs must
    never be shuffled or materialised. Texts are joined to the tiles first, and each pair is emitted
    in only one of its common buckets.

    By the triangle inequality, a line far from a core's first line cannot be similar to any line
    close to that first line. Such pairs are pruned, as are pairs whose components are already
    connected by the links in ``to_cores``.
    """
    buckets = sort_array(collect_set("bucket")).alias("buckets")
    lines = tiles.groupBy("node", "component").agg(buckets)
    linked_cores = to_cores.groupBy("component").agg(
        collect_set("other_component").alias("joined")
    )
    lines = salted_join(lines, linked_cores, ["component"], "left").drop("component")
    lines = lines.join(wording, "node").join(
        _core_distance_bounds(tiles, wording, min_similarity), "node", "left"
    )
    # With duplicate document ids, a text's length can differ from the one stored with the sketch.
    lines = lines.withColumn("n_chars", F.length("words"))
    tiles = salted_join(tiles, materialize(lines, "unsettled-lines"), ["node"])
    is_linked_to_core = array_contains("joined", col("core"))
    core_columns = {
        "gap": try_element_at("gaps", col("core")),
        "is_inside": col("component") == col("core"),
        "component": when(is_linked_to_core, col("core")).otherwise(col("component")),
    }
    tiles = tiles.withColumns(core_columns).drop(
        "load", "core", "core_load", "gaps", "joined"
    )
    right = tiles.where(~col("is_lower") | col("is_home"))
    pairs = join_with_full_parallelism(
        tiles.where("is_lower"), _prefix_other_columns(right, "tile"), ["tile"]
    )
    component = col("component")
    other_component = col("other_component")
    is_cross_component = when(
        col("other_is_lower"), component > other_component
    ).otherwise(component != other_component)
    min_distance = zeroifnull(
        when(col("other_is_inside"), col("gap") - col("other_gap"))
    )
    within_bound = min_distance <= _max_edit_distance(
        greatest("length", "other_length"), min_similarity
    )
    common_buckets = array_intersect("buckets", "other_buckets")
    bucket_index = pmod(
        F.hash("node").bitwiseXOR(F.hash("other_node")), size(common_buckets)
    )
    is_assigned_bucket = get(common_buckets, bucket_index) == col("bucket")
    return pairs.where(
        within_bound
        & is_cross_component
        & _is_candidate_pair(min_similarity)
        & is_assigned_bucket
    )


def _prefilter_by_ends(pairs: DataFrame, min_similarity: float) -> DataFrame:
    """Keep pairs that need the full edit distance check. The rest still cost a shorter check."""
    texts, lengths = (
        [col(name), col(f"other_{name}")] for name in ("words", "n_chars")
    )
    max_edits = _max_edit_distance(greatest(*lengths), min_similarity)
    return pairs.where(ends_within_edit_distance(texts, lengths, max_edits))


def _similar(worded: DataFrame, min_similarity: float) -> DataFrame:
    max_length = greatest(F.length("words"), F.length("other_words"))
    max_edits = _max_edit_distance(max_length, min_similarity)
    is_similar = within_edit_distance(col("words"), col("other_words"), max_edits)
    checked_pairs = worded.select(
        "component",
        "other_component",
        expand_struct_once(struct(is_similar.alias("is_similar"))),
    )
    return checked_pairs.where("is_similar").drop("is_similar")


def _rebuild_text(lines: Column, retained_indices: Column) -> Column:
    all_indices = indices(size(lines))

    def build_result(wordless_indices: Column) -> Column:
        null_id_fallback = when(
            col("doc_id").isNull(), array_except(all_indices, wordless_indices)
        )
        retained = coalesce(retained_indices, null_id_fallback, array())
        output_lines = transform(
            sort_array(array_union(retained, wordless_indices)), lambda n: get(lines, n)
        )
        n_lines = (size(all_indices) - size(wordless_indices)).cast("bigint")
        return struct(
            n_lines.alias("n_lines"),
            (n_lines - size(retained)).alias("n_removed"),
            when(lines.isNotNull(), array_join(output_lines, "\n")).alias("text"),
        )

    return bind(
        F.filter(all_indices, lambda n: ~lines[n].rlike(_WORD_PATTERN)), build_result
    )
