"""Tests for fuzzy line deduplication against a brute-force all-pairs reference."""

import itertools
import random
import re

from pyspark.sql.functions import broadcast, col, length, lit

from strandline.llm import fuzzy_lines
from strandline.llm.edits import (
    edit_distance_lower_bound,
    edit_distance_upper_bound,
    ends_within_edit_distance,
    within_edit_distance,
)
from strandline.llm.fuzzy_lines import dedupe_lines, drop_repeated_lines
from strandline.workspace import materialize_with_count
from tests.brute_force.sequences import connected_components
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    replace_random_words,
    generate_prose,
    words,
)


def normalised(line: str) -> str:
    return " ".join(re.findall(r"(?:[^\W_]|̇)+", line.lower()))


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def brute_force_similar_pairs(spark, lines: list[str]) -> list[tuple[str, str]]:
    """Return all pairs with edit similarity of at least 0.85, using an exact cross join."""
    lines_df = spark.createDataFrame([(line,) for line in lines], "a string")
    pairs_df = lines_df.repartition(8).crossJoin(broadcast(lines_df.toDF("b")))
    similar_df = pairs_df.where(
        "a < b AND 100 * levenshtein(a, b) <= 15 * greatest(len(a), len(b))"
    )
    return list(map(tuple, similar_df.collect()))


def test_dedupe_lines_matches_brute_force(spark):
    rng = random.Random(1)
    bases = [" ".join(words(rng, 12)) for _ in range(4)]
    variants = [
        f"{base} {rng.randrange(10**n)}" for base in bases for n in range(1, 20)
    ]
    variants += [replace_random_words(rng, base, 1) for base in bases * 10] + [
        f"{base} a" for base in bases
    ]
    variants += [f"  {base.upper()}!\r" for base in bases] + ["", "---", "1 2", "3 4"]
    variants += [" ".join(reversed(base.split())) for base in bases]
    generated_texts = [
        "\n".join([*rng.choices(variants, k=4), generate_prose(rng, 8)])
        for _ in range(90)
    ]
    texts = dict(enumerate([*generated_texts, *EDGE_CASE_TEXTS], -3))

    lines = {
        (doc_id, i): line
        for doc_id, text in texts.items()
        for i, line in enumerate((text or "").split("\n"))
    }
    first_positions = {
        normalised(line): pos
        for pos, line in reversed(lines.items())
        if normalised(line)
    }
    edges = brute_force_similar_pairs(spark, list(first_positions))
    assert len(edges) > 100
    kept_positions = {
        min(map(first_positions.get, group))
        for group in connected_components(list(first_positions), edges)
    }

    docs = documents(
        spark, [*texts.items(), *list(texts.items())[:9], (None, generated_texts[0])]
    )
    rows_by_id = by_id(dedupe_lines(docs))
    assert rows_by_id.pop(None).text == generated_texts[0] and set(rows_by_id) == set(
        texts
    )
    for doc_id, row in rows_by_id.items():
        doc_lines = {pos: line for pos, line in lines.items() if pos[0] == doc_id}
        expected_lines = [
            line
            for pos, line in doc_lines.items()
            if pos in kept_positions or not normalised(line)
        ]
        assert row.text == (
            None if texts[doc_id] is None else "\n".join(expected_lines)
        )
        assert row.n_lines == sum(bool(normalised(line)) for line in doc_lines.values())
        assert (row.n_removed, row.line_numbers) == (
            len(doc_lines) - len(expected_lines),
            "mine",
        )


def test_keeps_one_line_per_large_cluster_and_drops_emptied_documents(spark):
    texts = {
        n: f"This page was last changed by the editorial team on day {n}"
        for n in range(2500)
    }
    long_line = " ".join(words(random.Random(2), 80_000))
    texts |= {
        3000: long_line,
        3001: f"{long_line[:999]} new {long_line[999:]}\nown",
        3002: "",
    }
    docs = documents(spark, [*texts.items(), *[(3000, long_line)] * 3])
    deduped_df = drop_repeated_lines(docs)
    assert deduped_df.columns == docs.columns
    expected = {0: texts[0], 3000: long_line, 3001: "own", 3002: ""}
    assert {doc_id: row.text for doc_id, row in by_id(deduped_df).items()} == expected


def test_dated_short_and_unspaced_lines_match_despite_small_edits(spark):
    # The lines are synthetic test data.
    unspaced = "".join(chr(0x4E00 + 7 * n) for n in range(60))
    pairs = [
        ("Last updated on 2024-03-15 at 10:32", "Last updated on 2024-03-15 at 10:33"),
        ("Privacy policy", "Privacy polici"),
        ("4711 0815 2024 99", "4711 0816 2024 99"),
        (unspaced, f"{unspaced[:20]}的{unspaced[21:40]}是{unspaced[41:]}"),
        [
            " ".join(f"{name} {n}" for name in words(random.Random(5), 40))
            for n in (1, 2)
        ],
    ]
    texts = {doc_id: "\n".join(pair) for doc_id, pair in enumerate(pairs)} | {
        9: "Page 1\nPage 2"
    }
    actual = {
        doc_id: row.text
        for doc_id, row in by_id(dedupe_lines(documents(spark, texts))).items()
    }
    assert actual == {doc_id: pair[0] for doc_id, pair in enumerate(pairs)} | {
        9: texts[9]
    }


def test_clusters_numbered_lines_by_edit_distance_without_materializing_all_pairs(
    spark, written
):
    # The order numbers are synthetic test data.
    orders = [f"your order number is {n * 7919**2}" for n in range(3000)]
    texts = {n: f"{order}\nPage {n} of 9000" for n, order in enumerate(orders)}
    groups = connected_components(orders, brute_force_similar_pairs(spark, orders))
    expected = {min(group, key=orders.index) for group in groups} | {"Page 0 of 9000"}
    deduped_rows = drop_repeated_lines(documents(spark, texts)).collect()
    assert sorted(
        line for row in deduped_rows for line in row.text.split("\n")
    ) == sorted(expected)
    assert 2 < len(expected) < 3000
    assert max(table.n_rows for table in written) < 50 * 6000


def test_empty_input_returns_no_rows(spark):
    assert dedupe_lines(documents(spark, {})).collect() == []


def test_within_edit_distance_is_exact(spark):
    rng = random.Random(3)
    texts = [
        " ".join(rng.choices(["a", "b", "aé", "bab", "ш"], k=rng.randint(1, 6)))
        for _ in range(40)
    ]
    rows = [(a, b, rng.randint(0, 8)) for a, b in itertools.product(texts, texts)]
    pairs_df = spark.createDataFrame(rows, "a string, b string, allowed int")
    is_within = within_edit_distance(*map(col, pairs_df.columns))
    for a, b, max_edits, actual in pairs_df.select("*", is_within).collect():
        assert actual == (edit_distance(a, b) <= max_edits)


def test_detects_single_word_edits_across_line_lengths_and_multiple_passes(
    spark, monkeypatch
):
    monkeypatch.setattr(fuzzy_lines, "_ENTRIES_PER_PASS", 8000)
    rng = random.Random(4)
    lines = [" ".join(words(rng, n_words)) for n_words in range(14, 314)]
    texts = {
        doc_id: f"{line}\n{replace_random_words(rng, line, 1)}"
        for doc_id, line in enumerate(lines)
    }
    rows_by_id = by_id(dedupe_lines(documents(spark, texts)))
    assert [
        doc_id for doc_id, line in enumerate(lines) if rows_by_id[doc_id].text != line
    ] == []


def test_pairs_sharing_a_passage_are_compared_without_being_materialized(
    spark, written, monkeypatch
):
    monkeypatch.setattr(fuzzy_lines, "_LINES_PER_BLOCK", 32)
    rng = random.Random(6)
    passage = " ".join(words(rng, 16))
    lines = [f"{passage} {' '.join(words(rng, 6, 'south'))}" for _ in range(250)]
    docs = documents(spark, enumerate(lines))
    bucket_keys = {line: set() for line in lines}
    for row in fuzzy_lines.line_fingerprints(docs).collect():
        bucket_keys[lines[row.doc_id]] |= {
            (name, row[name]) for name in fuzzy_lines._BUCKET_KEYS
        }
    similar_pairs = brute_force_similar_pairs(spark, lines)
    edges = [(a, b) for a, b in similar_pairs if bucket_keys[a] & bucket_keys[b]]
    assert len(edges) > 0.95 * len(similar_pairs)
    groups = list(connected_components(lines, edges))
    deduped_rows = drop_repeated_lines(docs).collect()
    assert sorted(row.text for row in deduped_rows) == sorted(
        min(group, key=lines.index) for group in groups
    )
    assert 50 < len(groups) < 240
    pair_counts = [
        table.n_rows for table in written if "other_node" in table.rows.columns
    ]
    assert sum(pair_counts) <= 2 * len(lines)


def test_oversized_bucket_keeps_only_lines_with_a_neighbour_as_candidates(
    spark, written, monkeypatch
):
    monkeypatch.setattr(fuzzy_lines, "_LINES_PER_BUCKET", 64)
    rng = random.Random(7)
    # The serial numbers are synthetic test data.
    lines = [f"serial {rng.randrange(10**29, 10**30)}" for _ in range(600)]
    lines += [
        f"{line[:12]}0{line[12:20]}0{line[20:28]}0{line[28:]}0" for line in lines[:20]
    ]
    deduped_rows = drop_repeated_lines(documents(spark, enumerate(lines))).collect()
    assert sorted(row.text for row in deduped_rows) == sorted(lines[:600])
    assert [
        table.n_rows for table in written if table.rows.columns == ["node", "words"]
    ] == [40]


def test_edit_distance_bounds_hold(spark):
    rng = random.Random(8)
    texts = [
        " ".join(rng.choices(["a", "aé", "bab", "ш"], k=rng.randint(1, 6)))
        for _ in range(30)
    ]
    pairs_df = spark.createDataFrame(
        list(itertools.product(texts, texts)), "a string, b string"
    )
    text_cols = col("a"), col("b")
    bounds = edit_distance_lower_bound(
        *text_cols, lit(2), lit(6)
    ), edit_distance_upper_bound(*text_cols)
    for a, b, lower_bound, upper_bound in pairs_df.select("*", *bounds).collect():
        distance = edit_distance(a, b)
        assert lower_bound <= distance <= upper_bound
        assert distance <= 2 or lower_bound == min(distance, 6)


def test_line_far_from_cluster_pivot_is_not_compared_with_every_member(
    spark, monkeypatch
):
    rng = random.Random(9)
    pivot = " ".join(words(rng, 30))
    lines = [pivot, *(replace_random_words(rng, pivot, 1) for _ in range(80))]
    lines += [f"{pivot[:-60]} {''.join(rng.choices('pqwxz', k=59))}" for _ in range(40)]
    # Each line is similar to the previous one, although the last ones are far from the pivot.
    lines += ["ж" * n_edits + pivot[n_edits:] for n_edits in (20, 40, 60, 80)]
    lines = list(dict.fromkeys(map(normalised, lines)))
    pair_counts = []
    original_near_pairs = fuzzy_lines._near_pairs

    def spy_near_pairs(*args):
        pairs_df = original_near_pairs(*args)
        pair_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(fuzzy_lines, "_near_pairs", spy_near_pairs)
    deduped_rows = drop_repeated_lines(documents(spark, enumerate(lines))).collect()
    groups = connected_components(lines, brute_force_similar_pairs(spark, lines))
    assert sorted(row.text for row in deduped_rows) == sorted(
        min(group, key=lines.index) for group in groups
    )
    assert 0 < sum(pair_counts) < 40 * 40


def test_oversized_bucket_needs_no_extra_full_scan(spark, written, monkeypatch):
    texts = {
        n: f"This page was last changed by the editorial team on day {n}"
        for n in range(300)
    }
    sketches_df = fuzzy_lines.line_fingerprints(documents(spark, texts))
    sketches_df, n_lines = materialize_with_count(sketches_df, "sketches")
    results = []
    sketch_file = sketches_df.inputFiles()[0]
    for lines_per_bucket in (2048, 16):
        monkeypatch.setattr(fuzzy_lines, "_LINES_PER_BUCKET", lines_per_bucket)
        written.clear()
        candidates = set(
            fuzzy_lines._with_near_neighbour(sketches_df, 0.85, n_lines).collect()
        )
        results.append(
            (
                sum(sketch_file in table.rows.inputFiles() for table in written),
                candidates,
            )
        )
    assert results[0] == results[1]


def test_sketches_are_not_shuffled_to_singleton_buckets(spark, monkeypatch):
    rng = random.Random(10)
    lines = [
        " ".join(words(rng, 40, language))
        for language in ("north", "south", "east") * 30
    ]
    docs = documents(spark, enumerate([*lines, replace_random_words(rng, lines[0], 1)]))
    sketches_df, n_lines = materialize_with_count(
        fuzzy_lines.line_fingerprints(docs), "sketches"
    )
    row_counts = []
    original_fan_out = fuzzy_lines.fan_out

    def spy_fan_out(df, *partition_cols):
        row_counts.append(df.count())
        return original_fan_out(df, *partition_cols)

    monkeypatch.setattr(fuzzy_lines, "fan_out", spy_fan_out)
    candidates = fuzzy_lines._with_near_neighbour(sketches_df, 0.85, n_lines).collect()
    assert {row.node.doc_id for row in candidates} == {0, len(lines)}
    assert max(row_counts) < n_lines * len(fuzzy_lines._BUCKET_KEYS) / 10


def test_prefix_suffix_filter_has_no_false_negatives(spark):
    rng = random.Random(11)
    texts = [
        "".join(rng.choices("abcé ш\U0001f600", k=rng.randint(0, 24)))
        for _ in range(50)
    ]
    rows = [(a, b, rng.randint(0, 14)) for a, b in itertools.product(texts, texts)]
    rows += [(a, b, edit_distance(a, b)) for a, b, _ in rows]
    pairs_df = spark.createDataFrame(rows, "a string, b string, allowed int")
    text_cols = col("a"), col("b")
    passes_filter = ends_within_edit_distance(
        text_cols, list(map(length, text_cols)), col("allowed")
    )
    pruned_pairs = pairs_df.where(~passes_filter.eqNullSafe(True)).collect()
    assert len(pruned_pairs) > 1000
    assert all(edit_distance(a, b) > max_edits for a, b, max_edits in pruned_pairs)


def test_pairs_sharing_a_passage_are_pruned_by_prefix_or_suffix(spark, monkeypatch):
    rng = random.Random(12)
    footer, header = (
        " ".join(words(rng, 60, language))[:300] for language in ("north", "east")
    )
    bodies = [" ".join(words(rng, 40, "south"))[:130] for _ in range(120)]
    # Synthetic variants: replacing every third character leaves only the passage in common.
    bodies += [re.sub("(..).", r"\1x", text) for text in bodies[:4]]
    lines = [
        f"{text}{footer}" if i % 2 else f"{header}{text}"
        for i, text in enumerate(bodies)
    ]
    lines = list(map(normalised, lines))
    pair_counts = []
    original_similar = fuzzy_lines._similar

    def spy_similar(pairs_df, min_similarity):
        pair_counts.append(pairs_df.count())
        return original_similar(pairs_df, min_similarity)

    monkeypatch.setattr(fuzzy_lines, "_similar", spy_similar)
    docs = documents(spark, enumerate(lines))
    bucket_keys = {line: set() for line in lines}
    for row in fuzzy_lines.line_fingerprints(docs).collect():
        bucket_keys[lines[row.doc_id]] |= {
            (name, row[name]) for name in fuzzy_lines._BUCKET_KEYS
        }
    edges = [
        (a, b)
        for a, b in brute_force_similar_pairs(spark, lines)
        if bucket_keys[a] & bucket_keys[b]
    ]
    assert len(edges) >= 2
    groups = connected_components(lines, edges)
    deduped_rows = drop_repeated_lines(docs).collect()
    assert sorted(row.text for row in deduped_rows) == sorted(
        min(group, key=lines.index) for group in groups
    )
    assert sum(pair_counts) <= 2 * len(lines)


def test_skips_remaining_pairs_once_two_clusters_are_connected(spark, monkeypatch):
    rng = random.Random(13)
    base = " ".join(words(rng, 60))
    variants = base, replace_random_words(rng, base, 4)
    lines = [f"{variant} {n}" for n in range(100) for variant in variants]
    pair_counts = []
    original_near_pairs = fuzzy_lines._near_pairs
    original_near_neighbours = fuzzy_lines._near_neighbours

    def find_same_variant_neighbours(*args):
        return original_near_neighbours(*args).where(
            "node.doc_id % 2 = other_node.doc_id % 2"
        )

    def spy_near_pairs(*args):
        pairs_df = original_near_pairs(*args)
        pair_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(fuzzy_lines, "_near_neighbours", find_same_variant_neighbours)
    monkeypatch.setattr(fuzzy_lines, "_near_pairs", spy_near_pairs)
    deduped_rows = drop_repeated_lines(documents(spark, enumerate(lines))).collect()
    assert [row.text for row in deduped_rows] == lines[:1]
    assert pair_counts and sum(pair_counts) < len(lines)


def test_upper_bound_is_tight_for_long_lines_with_typos_gaps_or_no_spaces(spark):
    # The lines and their typos are synthetic test data.
    rng = random.Random(14)
    spaced = " ".join(words(rng, 4000, "south"))
    unspaced = "".join(chr(0x4E00 + rng.randrange(2000)) for _ in range(4000))
    rows = [(line, *re.subn("(.{39}).", r"\1ж", line)) for line in (spaced, unspaced)]
    rows += [
        (spaced, spaced[:5000] + spaced[8000:], 3000),
        (unspaced, f"{unspaced}abc", 3),
    ]
    rows += [(b, a, n_edits) for a, b, n_edits in rows]
    pairs_df = spark.createDataFrame(rows, "a string, b string, n_edits int")
    results = pairs_df.select(
        "n_edits", edit_distance_upper_bound(col("a"), col("b"))
    ).collect()
    assert [upper_bound for _, upper_bound in results] == [
        n_edits for n_edits, _ in results
    ]
