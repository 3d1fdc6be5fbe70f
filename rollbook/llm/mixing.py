"""Mix sources to target weights by entropy balancing, using only DataFrame operations.

Entropy balancing (Hainmueller, 2012) finds the per-document sampling rates r that are closest to
one: they minimise the sum of ``r log r - r``, subject to each source's word count matching its
target and no rate exceeding ``max_copies``. The solution is exponentially tilted,
``r = min(max_copies, exp(tilt * size))``, with one dual variable ``tilt`` per source. Rates of long
documents therefore deviate more from one than those of short ones. The dual is convex, and its
gradient and curvature are sums over documents, so a Newton step for all sources is one aggregation.

Planning shuffles only document sizes and collects no per-source or per-document data to the driver.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    regexp_count,
    row_number,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from rollbook.functions.numbers import total
from rollbook.llm.execution import stored, text_or_empty
from rollbook.llm.rows import draw, document_keys, named, join_results
from rollbook.llm.words import WORD
from rollbook.operators.joins import join_lookup
from rollbook.operators.ranking import with_preceding_sum

VOLUME_MULTIPLIER = 1.5
MAX_COPIES = 2

# Relative error allowed when fitting rates to a target. Rounding still uses the exact target.
TOLERANCE = 1e-6

# Each iteration bisects the bracket or takes a Newton step inside it; about five usually suffice.
_MAX_ITERATIONS = 200

# Number of next-ranked documents considered for filling a source's remaining shortfall.
_SHORTLIST_SIZE = 64


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Return ``source`` and ``weight``, cycling ``pattern`` over the sorted sources, nulls last."""
    sources = docs.select("source", lit(1).alias("one")).distinct()
    ranked = with_preceding_sum(
        stored(sources), [], [asc_nulls_last("source")], "one", "rank"
    )
    weights = array(*(lit(float(weight)) for weight in pattern))
    return ranked.select("source", weights[col("rank") % len(pattern)].alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    volume: float = VOLUME_MULTIPLIER,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
) -> DataFrame:
    """Add ``size`` in words, ``source_size``, the source's ``target``, ``rate`` and ``copies``.

    A budget of ``volume`` times the total word count is allocated to sources by ``weight``. Each
    target is capped at ``max_copies`` times the source size, and the excess is redistributed.
    ``copies`` is the rate rounded down or up, such that each source is within half a document of
    its target. The result is deterministic for the same rows and ``seed``.

    Null is treated as a regular source. Sources without a positive weight get no copies, and
    multiple weights for a source are summed. Null and empty texts have size 0 and no copies. Rows
    with the same id, source and text are all counted and rounded together; ids may be null. Output
    columns overwrite input columns of the same name, and all others are preserved. Empty input
    gives an empty result.
    """
    return join_results(
        docs, _join_keys(), _build_plan(docs, weights, volume, max_copies, seed)
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    volume: float = VOLUME_MULTIPLIER,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
) -> DataFrame:
    """Resample rows according to :func:`plan_mix`, numbering their copies from 1 in ``copy``."""
    plan = _build_plan(docs, weights, volume, max_copies, seed)
    joined = join_results(
        docs, _join_keys(), plan.select(*_join_keys(), col("copies").alias("copy"))
    )
    return joined.filter("copy > 0").withColumn(
        "copy", explode(sequence(lit(1), "copy"))
    )


def _join_keys() -> dict[str, Column]:
    return {**document_keys(), "source": col("source")}


def _join_on_source(df: DataFrame, sources: DataFrame, how: str = "inner") -> DataFrame:
    return join_lookup(df, sources, "source", how, match_nulls=True)


def _build_plan(
    docs: DataFrame, weights: DataFrame, volume: float, max_copies: int, seed: int
) -> DataFrame:
    if volume < 0 or max_copies < 1:
        raise ValueError("the volume cannot be negative, and one copy must be allowed")
    size = regexp_count(text_or_empty(), lit(WORD)).cast("long").alias("size")
    doc_sizes = docs.select(*named(_join_keys()), size)
    unique_docs = stored(
        doc_sizes.groupBy(*doc_sizes.columns).agg(F.sum("size").alias("words"))
    )
    histogram = stored(
        unique_docs.groupBy("source", "size").agg(F.sum("words").alias("words"))
    )
    tilts = _solve_tilts(
        histogram, _compute_targets(histogram, weights, volume, max_copies), max_copies
    )
    doc_rates = _join_on_source(unique_docs, tilts).withColumn(
        "rate", _sampling_rate(max_copies)
    )
    rounded = _round_to_copies(doc_rates, seed)
    return rounded.select(
        *_join_keys(), "size", "source_size", "target", "rate", "copies"
    )


def _compute_targets(
    histogram: DataFrame, weights: DataFrame, volume: float, max_copies: int
) -> DataFrame:
    """Compute ``source_size``, ``target`` and ``typical_size`` for each source.

    ``typical_size`` is the geometric mean of the document sizes, weighted by word count.
    """
    mean_log_size = try_divide(F.sum(col("words") * log("size")), F.sum("words"))
    sizes = histogram.groupBy("source").agg(
        F.sum("words").alias("source_size"), exp(mean_log_size).alias("typical_size")
    )
    weight_sums = weights.groupBy("source").agg(
        F.sum(col("weight").cast("double")).alias("weight")
    )
    sources = _join_on_source(sizes, weight_sums, "left")
    sources = stored(sources.withColumn("weight", greatest("weight", lit(0.0))))

    # The scale is words per unit of weight. Raising it can only cap more sources, and
    # redistributing their excess raises it again.
    scale = 0.0
    cap = col("source_size") * max_copies
    while True:
        is_capped = col("weight") * scale >= cap
        total_words, capped_words, uncapped_weight = sources.agg(
            total("source_size"), total(cap, is_capped), total("weight", ~is_capped)
        ).first()
        next_scale = (
            (volume * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            return sources.withColumn("target", least(col("weight") * scale, cap))
        scale = next_scale


def _sampling_rate(max_copies: int) -> Column:
    """Return the exponentially tilted sampling rate.

    Zero and capped targets are special cases because no finite tilt reaches them.
    """
    exponent = col("tilt") * col("size")
    is_capped = col("target") >= col("source_size") * max_copies
    return (
        when((col("size") == 0) | (col("target") == 0), 0.0)
        .when(is_capped | (exponent >= math.log(max_copies)), float(max_copies))
        .otherwise(exp(exponent))
    )


def _solve_tilts(
    histogram: DataFrame, targets: DataFrame, max_copies: int
) -> DataFrame:
    """Solve for each source's ``tilt`` with a safeguarded Newton method.

    Every iteration narrows a bracket around the tilt, falling back to bisection when the rate cap
    pushes a Newton step outside it. The result also includes the source size, the target and
    ``missing``, the shortfall in words if all rates are rounded down.
    """
    tilt, low, high, target = (col(name) for name in ("tilt", "low", "high", "target"))
    log_ratio = zeroifnull(log(try_divide(target, "source_size")))
    state = targets.select(
        "source",
        "source_size",
        "target",
        zeroifnull(log_ratio / col("typical_size")).alias("tilt"),
        (least(log_ratio, lit(0.0)) - 1).alias("low"),
        lit(math.log(max_copies)).alias("high"),
    )
    rate = _sampling_rate(max_copies)
    words = col("words")
    excess = col("excess")
    converged = F.abs(excess) <= TOLERANCE * target
    for _ in range(_MAX_ITERATIONS):
        sums = (
            _join_on_source(histogram, state)
            .groupBy(*state.columns)
            .agg(
                (F.sum(words * rate) - target).alias("excess"),
                total(words * rate * col("size"), rate < max_copies).alias("curvature"),
                (target - F.sum(words * floor(rate))).alias("missing"),
            )
        )
        sums = stored(sums)
        if sums.filter(~converged).count() == 0:
            return sums.select("source", "source_size", "target", "tilt", "missing")
        narrowed = sums.withColumns(
            {
                "low": when(excess < 0, tilt).otherwise(low),
                "high": when(excess > 0, tilt).otherwise(high),
            }
        )
        newton = tilt - try_divide(excess, "curvature")
        next_tilt = when(converged, tilt).when((low < newton) & (newton < high), newton)
        state = narrowed.withColumn("tilt", next_tilt.otherwise((low + high) / 2))[
            state.columns
        ]
    raise ArithmeticError(
        f"the rates did not reach their targets in {_MAX_ITERATIONS} steps"
    )


def _round_to_copies(doc_rates: DataFrame, seed: int) -> DataFrame:
    """Round rates down, then round some up in random order to cover the ``missing`` words.

    Documents are ranked by Pareto sampling, so the probability of rounding up is roughly the
    fractional part of the rate. Once a document would overshoot the target, the remaining shortfall
    is filled with the shortest of the next-ranked documents. Running totals are computed in
    slices, so a large source is not processed by a single task.
    """
    words = col("words")
    before = col("before")
    missing = col("missing")
    fraction = col("rate") % 1
    uniform = draw(lit(seed), *_join_keys())
    pareto_key = when(fraction > 0, uniform / (1 - uniform) * (1 - fraction) / fraction)
    order_by = [asc_nulls_last("turn"), *document_keys()]
    ranked = with_preceding_sum(
        doc_rates.withColumn("turn", pareto_key), "source", order_by, "words", "before"
    )
    ranked = stored(
        ranked.withColumn("fits", (fraction > 0) & (before + words <= missing))
    )

    source_window = Window.partitionBy("source")
    shortest_first = source_window.orderBy("words", *document_keys())
    midpoint = (
        F.min(before).over(source_window)
        + F.sum(words).over(shortest_first)
        - words / 2
    )
    candidates = (
        ranked.filter((fraction > 0) & ~col("fits"))
        .withColumn("place", row_number().over(source_window.orderBy(*order_by)))
        .filter(col("place") <= _SHORTLIST_SIZE)
        .select(*_join_keys(), (midpoint < missing).alias("fills"))
    )
    joined = join_lookup(
        ranked, stored(candidates), list(_join_keys()), "left", match_nulls=True
    )
    rounded_up = when(col("fits") | col("fills"), 1).otherwise(0)
    return joined.withColumn("copies", (floor("rate") + rounded_up).cast("int"))
