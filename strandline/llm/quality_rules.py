"""Rule-based quality filtering with a bounded false rejection rate, in pure DataFrame operations.

Each rule computes the z-score of one text signal relative to good documents. A per-stratum
*tolerance* is the largest z-score allowed, which gives one cutoff per rule. The tolerance is
calibrated with "Learn then Test" (Angelopoulos et al., 2021):

1. Estimate each signal's mean and standard deviation from a quarter of the labelled documents.
2. On the rest, run an exact binomial test for each tolerance in a fixed grid, with the null
   hypothesis that it rejects too many good documents. Tests run from lenient to strict and stop
   at the first failure (fixed-sequence testing), with a Bonferroni correction across strata.
3. The guarantee holds simultaneously for all passing tolerances, so select the one with the fewest
   errors on the labelled data.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    avg,
    ceil,
    col,
    count_if,
    exp,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    log1p,
    map_from_arrays,
    pmod,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    stddev_pop,
    struct,
    transform,
    when,
    xxhash64,
)

from strandline.functions.columns import bind, expand_struct_once
from strandline.llm.corpus import (
    WORD_PATTERN,
    binary_labels,
    indices,
    text_or_empty,
    split_words,
)
from strandline.operators.skew import salted_join
from strandline.workspace import materialize, materialize_with_count, release

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
TOLERANCES = tuple(round(2 ** (step / 4), 3) for step in range(33))

_SYMBOL_PATTERN = "[#*$%&|<>]"


class Rule(NamedTuple):
    """A rule that rejects texts whose ``signal``, computed from the text counts, is too high.

    ``least_spread`` is a floor on the standard deviation, for signals that barely vary among good
    documents.
    """

    name: str
    signal: Callable[[], Column]
    least_spread: float


def _ratio(numerator: str, denominator: str) -> Column:
    return col(numerator) / greatest(denominator, lit(1))


RULES = (
    Rule("symbols", lambda: _ratio("n_symbols", "word_chars"), 0.005),
    Rule("capitals", lambda: _ratio("n_capitals", "word_chars"), 0.02),
    Rule("duplicate_lines", lambda: _ratio("n_dup_lines", "n_lines"), 0.05),
    Rule("repeated_passages", lambda: _ratio("n_repeat_words", "n_words"), 0.05),
    Rule("long_words", lambda: _ratio("word_chars", "n_words"), 0.25),
    Rule("short_words", lambda: -_ratio("word_chars", "n_words"), 0.25),
    Rule(
        "monotony", lambda: -log1p("n_distinct_words") / log(col("n_words") + 2), 0.02
    ),
)


class ScreeningResult(NamedTuple):
    """The result of ``screen_by_rules``.

    ``verdicts`` has one row per input row: ``doc_id``, the ``BASE_COUNTS``, ``base_failed``,
    ``kept`` and ``failed_rules``. ``cutoffs`` has one row per calibrated stratum: ``stratum``,
    ``tolerance``, a ``cutoffs`` map keyed by rule name, and the binomial test's ``n_good``,
    ``n_rejected`` and ``n_allowed``.
    """

    verdicts: DataFrame
    cutoffs: DataFrame


def screen_by_rules(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
    risk: float = 0.05,
    rules: Sequence[Rule] = RULES,
) -> ScreeningResult:
    """Calibrate the rules on all labelled documents (1 = good, 0 = bad) and screen every document.

    A text fails the base rules if it has fewer than 20 words, which includes null and empty texts,
    or if over 30% of its words are in repeated passages. With probability ``1 - risk``, the
    calibrated rules reject at most ``max_false_rejection`` of the remaining good documents in every
    stratum. Strata with too few labels for this guarantee use only the base rules.

    Null is treated as its own stratum, null labels are ignored, and ``doc_id`` is the only input
    column returned. Long texts are not truncated. Duplicate rows each get a verdict but count once
    for calibration. Ties between tolerances go to the most lenient. Empty input gives empty
    verdicts and cutoffs.
    """
    if not (0 < max_false_rejection < 1 and 0 < risk < 1):
        raise ValueError(
            "the false rejection rate and the risk must lie between 0 and 1"
        )
    # Wrap the stratum in a struct to make the join key null-safe.
    group_key = struct(col(stratum).alias("stratum")).alias("group")
    doc_counts = docs.select(
        "doc_id", group_key, expand_struct_once(text_counts(text_or_empty()))
    )
    doc_counts = materialize(
        doc_counts.withColumn("base_failed", _fails_base_rules()), "text-counts"
    )

    labelled = doc_counts.where(~col("base_failed")).join(
        binary_labels(labels, label), "doc_id"
    )
    labelled = materialize(labelled.distinct(), "labelled-counts")
    in_scaling_split = pmod(xxhash64("doc_id"), lit(4)) == 0
    scales = _compute_signal_scales(
        labelled.where(in_scaling_split & (col("label") == 1)), rules
    )
    z_scores = [
        (rule.signal() - mean) / stddev for rule, (mean, stddev) in zip(rules, scales)
    ]
    holdout = labelled.where(~in_scaling_split).withColumn(
        "distance", array_max(array(*z_scores))
    )
    calibration = _calibrate_tolerances(holdout, max_false_rejection, risk)
    release(labelled)

    tolerance = col("tolerance")
    failures = [
        when(z_score > tolerance, rule.name) for rule, z_score in zip(rules, z_scores)
    ]
    verdicts = (
        salted_join(
            doc_counts, calibration.select("group", "tolerance"), ["group"], "left"
        )
        .withColumn("failed_rules", array_compact(array(*failures)))
        .withColumn("kept", ~col("base_failed") & (size("failed_rules") == 0))
        .select("doc_id", *BASE_COUNTS, "base_failed", "kept", "failed_rules")
    )
    cutoffs = array(*(mean + tolerance * stddev for mean, stddev in scales))
    cutoffs_by_rule = map_from_arrays(
        lit([rule.name for rule in rules]), cutoffs
    ).alias("cutoffs")
    test_columns = ("n_good", "n_rejected", "n_allowed")
    return ScreeningResult(
        verdicts,
        calibration.select(
            "group.stratum", "tolerance", cutoffs_by_rule, *test_columns
        ),
    )


def text_counts(text: Column) -> Column:
    """Return a struct of the text counts used by the rules.

    ``word_chars`` counts code points in words. ``n_dup_lines`` counts non-blank lines that repeat
    an earlier line. ``n_repeat_words`` counts words in 8-word windows that occur more than once.
    """
    nonblank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def build_counts(words: Column, lines: Column) -> Column:
        fields = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_distinct_words": size(array_distinct(words)),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in fields.items())
        )

    return bind(
        split_words(text),
        lambda words: bind(nonblank_lines, lambda lines: build_counts(words, lines)),
    )


def allowed_failures(n_trials: Column, rate: float, alpha: float) -> Column:
    """Return the largest k with P(Binomial(n_trials, rate) <= k) <= alpha, or -1 if there is none.

    Only terms near the mean are summed, so time and memory grow with the square root of
    ``n_trials``. By Bernstein's inequality, the omitted terms total less than 1e-30.
    """
    mean = n_trials * rate
    half_width = 12 * sqrt(mean * (1 - rate)) + 50
    min_k = greatest(floor(mean - half_width), lit(0))
    outcomes = sequence(min_k, least(ceil(mean + half_width), n_trials))

    def make_state(log_term: Column, log_sum: Column, k: Column) -> Column:
        return struct(
            log_term.alias("log_term"), log_sum.alias("log_sum"), k.alias("k")
        )

    def sum_terms(log_limit: Column) -> Column:
        """Sum terms in log space relative to the first, tracking the last ``k`` within the limit."""

        def add_term(acc: Column, k: Column) -> Column:
            log_max = greatest(acc.log_sum, acc.log_term)
            log_sum = log_max + log1p(exp(least(acc.log_sum, acc.log_term) - log_max))
            next_term = acc.log_term + log(
                (n_trials - k) / (k + 1) * (rate / (1 - rate))
            )
            return make_state(
                next_term, log_sum, when(log_sum <= log_limit, k).otherwise(acc.k)
            )

        return aggregate(
            outcomes, make_state(lit(0.0), lit(-math.inf), min_k - 1), add_term
        )

    return bind(
        sum_terms(lit(0.0)).log_sum,
        lambda log_total: sum_terms(log_total + math.log(alpha)).k,
    )


def _fails_base_rules() -> Column:
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    return (col("n_words") < MIN_WORDS) | is_repetitive


def _count_repeated_words(words: Column) -> Column:
    starts = indices(size(words) - REPEAT_WINDOW + 1)

    def ngram_at(start: Column) -> Column:
        return F.slice(words, start + 1, REPEAT_WINDOW)

    def ngram_with_start(start: Column) -> Column:
        return struct(
            array_join(ngram_at(start), " ").alias("words"), start.alias("start")
        )

    def find_repeat_starts(sorted_ngrams: Column) -> Column:
        def has_equal_neighbour(ngram: Column, i: Column) -> Column:
            before = get(sorted_ngrams, i - 1)
            after = get(sorted_ngrams, i + 1)
            return (ngram.words == before.words) | (ngram.words == after.words)

        return sort_array(F.filter(sorted_ngrams, has_equal_neighbour).start)

    def count_covered_words(repeat_starts: Column) -> Column:
        increments = transform(
            repeat_starts,
            lambda start, i: least(
                start - get(repeat_starts, i - 1), lit(REPEAT_WINDOW)
            ),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    # A cheap hash check rules out most texts; only the rest need an exact sort of their n-grams.
    hashes = transform(starts, lambda start: xxhash64(ngram_at(start)))
    may_repeat = size(array_distinct(hashes)) < size(starts)
    sorted_ngrams = sort_array(transform(starts, ngram_with_start))
    return when(
        may_repeat, bind(bind(sorted_ngrams, find_repeat_starts), count_covered_words)
    ).otherwise(0)


def _compute_signal_scales(
    good_docs: DataFrame, rules: Sequence[Rule]
) -> list[tuple[float, float]]:
    """Return each signal's mean and floored stddev, rounded to be independent of summation order."""
    moments = good_docs.agg(
        *(array(avg(r.signal()), stddev_pop(r.signal())) for r in rules)
    )
    return [
        (round(mean or 0, 6), max(round(stddev or 0, 6), rule.least_spread))
        for rule, (mean, stddev) in zip(rules, moments.first())
    ]


def _calibrate_tolerances(
    holdout: DataFrame, max_false_rejection: float, risk: float
) -> DataFrame:
    is_good = col("label") == 1

    def evaluate_tolerance(tolerance: float) -> Column:
        is_rejected = col("distance") > tolerance
        return struct(
            count_if(is_good == is_rejected).alias("n_errors"),
            lit(-tolerance).alias("strictness"),
            count_if(is_good & is_rejected).alias("n_rejected"),
        )

    strata = holdout.groupBy("group").agg(
        count_if(is_good).alias("n_good"),
        array(*map(evaluate_tolerance, TOLERANCES)).alias("trials"),
    )
    # Skip strata too small to pass even with zero rejections, so they use none of the risk budget.
    is_testable = col("n_good") * math.log1p(-max_false_rejection) <= math.log(risk)
    strata, n_strata = materialize_with_count(strata.where(is_testable), "trials")
    n_allowed = allowed_failures(
        col("n_good"), max_false_rejection, risk / max(n_strata, 1)
    )
    # Rejections are monotonic in strictness, so filtering equals stopping at the first failure.
    passing_trials = F.filter(
        "trials", lambda trial: trial.n_rejected <= col("n_allowed")
    )
    tested = strata.select(
        "*", expand_struct_once(struct(n_allowed.alias("n_allowed")))
    )
    best = tested.withColumn("best", array_min(passing_trials)).where(
        col("best").isNotNull()
    )
    tolerance = (-col("best.strictness")).alias("tolerance")
    calibration = best.select(
        "group", tolerance, "n_good", "best.n_rejected", "n_allowed"
    )
    calibration = materialize(calibration, "tolerances")
    release(strata)
    return calibration
