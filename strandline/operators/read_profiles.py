"""Quality-control summaries of a read table.

Each valid read is counted once. A sequencing run is identified by its files' parent directory.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    inline,
    lit,
    percentile_approx,
    regexp_replace,
    row_number,
    stack,
    try_divide,
    upper,
    when,
)

from strandline.functions.buffers import (
    flatten_strings,
    concat_in_chunks,
    coalesce_batches,
)
from strandline.functions.letters import count_letters
from strandline.functions.paths import parent_folder
from strandline.functions.quality import score_totals
from strandline.operators import kmers
from strandline.operators.layout import get_parallelism
from strandline.operators.validation import filter_valid, select_valid_records
from strandline.tables import READS
from strandline.workspace import materialize_with_metrics

_SKETCH_BANDS, _BAND_WIDTH = 512, 16

_BASES = "ACGTN"
_QUARTILES = (25, 50, 75)
_POSITION_KEY = ("run_dir", "base_position")
_CELL_COLUMNS = ("letter", "score", "n")
# Use smaller partitions, since each task holds its cells in two hash tables and a sort at once.
_TASKS_PER_PARTITION = 4
_PAIRS_PER_CHUNK = 1 << 14


def _run_dir() -> Column:
    return parent_folder(F.col("file_path")).alias("run_dir")


def _explode_rollup_levels(**group_names: Column) -> Column:
    """Return a generator expression that emits each row once per rollup level."""
    stack_args = [
        col for grain, name in group_names.items() for col in (lit(grain), name)
    ]
    return stack(lit(len(group_names)), *stack_args).alias("grain", "group_name")


def build_yield_report(reads: DataFrame) -> DataFrame:
    """Report read and base counts, GC content and base quality per file, per run and overall."""
    sequence = upper("sequence")
    per_read = select_valid_records(
        reads,
        READS,
        "length",
        count_letters(sequence, "GC").alias("n_gc"),
        count_letters(sequence, "N").alias("n_unknown"),
        score_totals("quality_scores").alias("scores"),
    ).select(
        "file_path", lit(1).alias("n_reads"), "length", "n_gc", "n_unknown", "scores.*"
    )
    metric_cols = per_read.drop("file_path").columns
    per_file = per_read.groupBy("file_path").agg(
        *(F.sum(name).alias(name) for name in metric_cols)
    )
    totals = {name: F.sum(name) for name in metric_cols}
    return (
        per_file.select(
            _explode_rollup_levels(
                file=F.col("file_path"), run=_run_dir(), total=lit("")
            ),
            *metric_cols,
        )
        .groupBy("grain", "group_name")
        .agg(
            totals["n_reads"].alias("n_reads"),
            totals["length"].alias("n_bases"),
            try_divide(totals["n_gc"], totals["length"] - totals["n_unknown"]).alias(
                "gc_fraction"
            ),
            try_divide(totals["n_high_scores"], totals["n_scores"]).alias(
                "q30_fraction"
            ),
            try_divide(totals["score_sum"], totals["n_scores"]).alias("mean_score"),
        )
    )


def build_position_profile(reads: DataFrame) -> DataFrame:
    """Compute base composition, mean score and exact score quartiles per run and read position.

    A histogram cell holds the count of either one base or one score at a position. Cells are
    pre-aggregated in Arrow batches and shuffled once, packed into one row per position. Spark then
    sums and ranks them without another shuffle.
    """

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in coalesce_batches(
            cell_batch for batch in batches for cell_batch in _count_cells(batch)
        ):
            yield from _group_cells_by_position(chunk)

    array_fields = "letter array<tinyint>, score array<tinyint>, n array<bigint>"
    count = F.col("n")
    score = F.col("score").cast("int")
    positions = (
        select_valid_records(reads, READS, "sequence", "quality_scores")
        .select(_run_dir(), upper("sequence").alias("sequence"), "quality_scores")
        .mapInArrow(
            pre_aggregate, f"run_dir string, base_position bigint, {array_fields}"
        )
    )
    cells = (
        positions.repartition(
            _TASKS_PER_PARTITION * get_parallelism(reads.sparkSession), *_POSITION_KEY
        )
        .select(*_POSITION_KEY, inline(arrays_zip(*_CELL_COLUMNS)))
        .groupBy(*_POSITION_KEY, "letter", "score")
        .agg(F.sum(count).alias("n"))
    )
    # Window partitions are bounded: a position has at most one cell per base and per tinyint score.
    n_scored = F.sum(when(score.isNotNull(), count))
    position_window = Window.partitionBy(*_POSITION_KEY)
    score_window = position_window.orderBy("score")
    rank_cols = {
        "up_to": n_scored.over(score_window),
        "rank": row_number().over(score_window),
    }
    ranked = cells.withColumns(rank_cols).withColumn(
        "n_scores", n_scored.over(position_window)
    )

    def sum_over_position(value: Column) -> Column:
        return F.sum(value).over(position_window)

    def count_base(base: str) -> Column:
        return sum_over_position(when(F.col("letter") == ord(base), count).otherwise(0))

    def score_percentile(percent: int) -> Column:
        reaches_percentile = 100 * F.col("up_to") >= percent * F.col("n_scores")
        return F.min(when(reaches_percentile, score)).over(position_window)

    # Window functions reuse the existing sort order; a groupBy would need more memory.
    position_stats = ranked.select(
        "rank",
        *_POSITION_KEY,
        sum_over_position(when(F.col("letter").isNotNull(), count)).alias("n_reads"),
        *(count_base(base).alias(f"n_{base.lower()}") for base in _BASES),
        (sum_over_position(score * count) / F.col("n_scores")).alias("mean_score"),
        *(
            score_percentile(percent).alias(f"score_p{percent}")
            for percent in _QUARTILES
        ),
    )
    return position_stats.where(F.col("rank") == 1).drop("rank")


def _count_cells(reads: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    bases, offsets = flatten_strings(reads["sequence"])
    runs = reads["run_dir"].dictionary_encode()
    row_indices = reads["quality_scores"].value_parent_indices()
    columns = {
        "run_dir": runs.indices.take(row_indices),
        "base_position": np.arange(len(bases)) - offsets[row_indices.to_numpy()] + 1,
        "letter": bases.view(np.int8),
        "score": reads["quality_scores"].flatten(),
    }
    joint_counts = (
        pa.table(columns)
        .group_by(list(columns), use_threads=False)
        .aggregate([([], "count_all")])
    )
    return _marginalize_counts(
        joint_counts.rename_columns({"count_all": "n"}), runs.dictionary
    )


def _marginalize_counts(
    joint_counts: pa.Table, run_dirs: pa.Array
) -> Iterator[pa.RecordBatch]:
    """Sum joint (base, score) counts into marginal cells, chunked to bound memory on long reads."""
    joint_counts = joint_counts.sort_by([(name, "ascending") for name in _POSITION_KEY])
    for chunk in map(pa.table, joint_counts.to_batches(_PAIRS_PER_CHUNK)):
        marginals = [_sum_counts(chunk, name) for name in ("letter", "score")]
        cells = pa.concat_tables(marginals, promote_options="default")
        decoded = cells.set_column(0, "run_dir", run_dirs.take(cells["run_dir"]))
        yield from decoded.select(
            [*_POSITION_KEY, *_CELL_COLUMNS]
        ).combine_chunks().to_batches()


def _sum_counts(counts: pa.Table, *group_cols: str) -> pa.Table:
    sums = counts.group_by([*_POSITION_KEY, *group_cols], use_threads=False).aggregate(
        [("n", "sum")]
    )
    return sums.rename_columns({"n_sum": "n"})


def _group_cells_by_position(cells: pa.RecordBatch) -> list[pa.RecordBatch]:
    """Return one row per run and position, with its distinct cells collected into list columns."""
    grouped = _sum_counts(pa.table(cells), "letter", "score").group_by(
        _POSITION_KEY, use_threads=False
    )
    collected = grouped.aggregate([(name, "list") for name in _CELL_COLUMNS])
    return collected.rename_columns(
        {f"{name}_list": name for name in _CELL_COLUMNS}
    ).to_batches()


def compute_read_quantiles(
    reads: DataFrame,
    percents: Sequence[int] = (5, 25, 50, 75, 95),
    accuracy: int = 1000,
) -> DataFrame:
    """Compute approximate percentiles of read length and mean quality per run.

    The relative rank error is at most ``1 / accuracy``.
    """
    scored_reads = select_valid_records(
        reads, READS, "length", score_totals("quality_scores").alias("scores")
    )
    mean_quality = try_divide(F.col("scores.score_sum"), F.col("scores.n_scores"))
    probabilities = [percent / 100 for percent in percents]
    length = when(mean_quality.isNotNull(), F.col("length"))
    per_run = scored_reads.groupBy(_run_dir()).agg(
        lit(list(percents)).alias("pct"),
        F.count(mean_quality).alias("n_reads"),
        percentile_approx(length, probabilities, accuracy).alias("approx_length"),
        percentile_approx(mean_quality, probabilities, accuracy).alias(
            "approx_quality"
        ),
    )
    per_percentile = inline(arrays_zip("pct", "approx_length", "approx_quality"))
    quantiles = per_run.where(F.col("n_reads") > 0).select(
        "run_dir", "n_reads", per_percentile
    )
    return quantiles.select(*per_run.columns)


def compute_kmer_spectrum(reads: DataFrame, k: int = 21) -> DataFrame:
    """Count the distinct canonical k-mers at each multiplicity."""
    return kmers.compute_spectrum(select_valid_records(reads, READS, "sequence"), k)


def estimate_distinct_kmers(reads: DataFrame, k: int = 21) -> DataFrame:
    """Count k-mer occurrences and estimate distinct canonical k-mers, per run and overall.

    Occurrence counts are exact; distinct counts are accurate to about 1%. Only sketches and one
    count per read are shuffled. The overall estimate comes from the union of the per-run sketches.
    """
    group_cols = ["grain", "group_name"]
    rollup_levels = _explode_rollup_levels(run=F.col("run_dir"), total=lit(""))
    # A k-mer ends at every base except the first k - 1 of each N-free segment.
    n_kmers = F.length(
        regexp_replace("sequence", rf"(?:[Nn]++|\A)[^Nn]{{0,{k - 1}}}+", "")
    )
    occurrences = (
        select_valid_records(reads, READS, n_kmers.alias("n"))
        .groupBy(_run_dir())
        .agg(F.sum("n").alias("n"))
        .select(rollup_levels, "n")
        .groupBy(*group_cols)
        .agg(F.sum("n").alias("n_occurrences"))
    )
    sequences = filter_valid(reads, READS).select(_run_dir(), "sequence")
    estimates = (
        kmers.build_kmer_sketches(sequences, "run_dir", k, _SKETCH_BANDS, _BAND_WIDTH)
        .select(rollup_levels, "*")
        .groupBy(*group_cols, "band")
        .agg(kmers.merge_band_sketches(_BAND_WIDTH))
        .groupBy(*group_cols)
        .agg(
            kmers.estimate_cardinality(_SKETCH_BANDS * _BAND_WIDTH).alias(
                "approx_distinct"
            )
        )
    )
    return occurrences.join(estimates, group_cols)


def find_overrepresented_kmers(
    reads: DataFrame, k: int = 21, one_in: int = 5000
) -> DataFrame:
    """Find the canonical k-mers that account for at least ``1 / one_in`` of all occurrences.

    Tasks count k-mers in large chunks and emit only those above one eighth of that frequency. As a
    result, ``approx_count`` undercounts by at most one eighth of the threshold, there are no false
    negatives, and the long tail of rare k-mers is never shuffled.
    """
    resolution = 8 * one_in

    def find_local_heavy_hitters(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in concat_in_chunks(
            kmers.iter_kmers(batches, k), kmers.KMERS_PER_PORTION
        ):
            unique_kmers, counts = np.unique(chunk, return_counts=True)
            is_frequent = counts * resolution > len(chunk)
            yield pa.record_batch(
                {
                    "n_total": [len(chunk)],
                    "kmers": [unique_kmers[is_frequent]],
                    "counts": [counts[is_frequent]],
                }
            )

    sequences = kmers.split_into_kmer_tiles(
        select_valid_records(reads, READS, "sequence").select("sequence"), k
    )
    schema = "n_total bigint, kmers array<bigint>, counts array<bigint>"
    partial_counts, n_total = materialize_with_metrics(
        sequences.mapInArrow(find_local_heavy_hitters, schema),
        "kmer-tallies",
        F.sum("n_total"),
    )
    return (
        partial_counts.select(inline(arrays_zip("kmers", "counts")).alias("kmer", "n"))
        .groupBy("kmer")
        .agg(F.sum("n").alias("approx_count"))
        .where(F.col("approx_count") >= n_total / one_in - n_total / resolution)
        .select(
            kmers.decode_kmer(F.col("kmer"), k).alias("kmer"),
            "approx_count",
            lit(n_total).cast("bigint").alias("n_total"),
        )
    )
