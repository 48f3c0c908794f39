"""Mix sources to target weights with Pareto order sampling (Rosén, 1997), using Spark SQL functions only.

Each source is repeated in full as many times as fits its target. The remaining words are sampled without
replacement, with each document's inclusion probability proportional to a measure (its size by default). Documents
whose probability reaches 1 are always included. The rest are ranked by the odds of a uniform draw divided by their
inclusion odds, and selected in that order. The sample size is fixed in words, so a source misses its target by at
most half a document. It can be fixed in documents instead, as in Rosén's original design.

The sampling plan has one row per source, from which each document's copy count is derived. No text is shuffled and
no source is sorted: rank histograms locate the narrow bin that contains each source's cutoff.

Sizes are word counts, and documents with no words get no copies. Null is treated as a regular source. Draws are
hashes of id and text, so results are deterministic, and rows with the same id and text are included or excluded
together, as one document.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmart.llm.documents import WORD_PATTERN, text_or_empty
from gridmart.operators.frames import join_lookup
from gridmart.sources.scratch import Scratch

# Adds ``weight`` to a DataFrame of ``source, source_size``. Sources without a positive weight are excluded.
WeightFunction = Callable[[DataFrame, Scratch], DataFrame]

# Measures are quantized to this many steps per doubling to bound the size of each source's histogram.
_MEASURE_STEPS = 16
# Histogram bins per unit of log odds, coarse then fine. A fine bin holds at most about 1/250,000 of a source.
_SLICES = (64, 65_536)
_ALWAYS_INCLUDED_RANK = -1000.0


def cycled_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a function that assigns ``weights`` round-robin to sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame, scratch: Scratch) -> DataFrame:
        order = F.col("source").asc_nulls_last()
        partitioned = scratch.keep(
            sources.repartitionByRange(order).withColumn(
                "range", F.spark_partition_id()
            )
        )
        preceding_count = F.sum("count").over(Window.orderBy("range")) - F.col("count")
        offsets = (
            partitioned.groupBy("range")
            .count()
            .select("range", preceding_count.alias("earlier"))
        )
        source_index = (
            F.col("earlier")
            + F.row_number().over(Window.partitionBy("range").orderBy(order))
            - 1
        )
        weight = F.lit([float(weight) for weight in weights])[
            (source_index % len(weights)).cast("int")
        ]
        return partitioned.join(F.broadcast(offsets), "range").select(
            *sources.columns, weight.alias("weight")
        )

    return assign_weights


def allocate_copies(
    docs: DataFrame,
    weight_fn: WeightFunction,
    scratch: Scratch,
    budget: float = 1.0,
    max_copies: int = 3,
    measure: Column | None = None,
    seed: int = 0,
    fixed_count: bool = False,
) -> DataFrame:
    """Return ``row`` (the input row as a struct) and ``size, source_size, target, probability, copies`` for every row.

    ``budget`` times the total word count is split across sources by weight. Each target is capped at ``max_copies``
    times the source size, and the excess is redistributed. ``probability`` is the chance of one extra copy beyond the
    full repeats. A document whose ``measure`` is null or not positive gets only the full repeats.

    With ``fixed_count``, the number of documents sampled from a source is the rounded sum of its probabilities,
    regardless of the seed. Its word count then meets the target only in expectation.
    """
    size = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
    uniform_draw = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 12) + 0.5
    ) / 2**52
    annotated_docs = docs.select(
        F.struct("*").alias("row"),
        F.struct("source").alias("group"),
        size.alias("size"),
        _log_odds(uniform_draw).alias("draw"),
        (size if measure is None else measure).alias("measure"),
    ).withColumn(
        "measure",
        F.pow(2.0, F.rint(F.log2("measure") * _MEASURE_STEPS) / _MEASURE_STEPS),
    )

    units = scratch.keep(annotated_docs.drop("row"))
    histogram = scratch.keep(
        units.groupBy("group", "measure").agg(F.sum("size").alias("words"))
    )
    sources = histogram.groupBy("group.source").agg(F.sum("words").alias("source_size"))
    targets = allocate_budget(
        scratch.keep(weight_fn(sources, scratch)), budget, max_copies
    )
    rates = scratch.keep(_compute_inclusion_rates(histogram, targets))
    units, quotas = (
        _convert_to_document_units(units, rates, scratch)
        if fixed_count
        else (units, rates)
    )
    plan = scratch.keep(
        rates.join(_compute_rank_cutoffs(units, quotas, scratch), "group", "left")
    )

    is_sampled = _sampling_rank() < F.coalesce("cutoff", F.lit(float("inf")))
    copies = F.when(
        F.col("size") > 0, F.col("whole") + F.when(is_sampled, 1).otherwise(0)
    ).otherwise(0)
    return join_lookup(annotated_docs, plan, ["group"], "left").select(
        "row",
        "size",
        "source_size",
        "target",
        _inclusion_probability().alias("probability"),
        copies.cast("int").alias("copies"),
    )


def repeat_rows(allocations: DataFrame) -> DataFrame:
    """Build the mix from the output of `allocate_copies` by repeating each original row ``copies`` times."""
    return allocations.select(
        "row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    ).select("row.*")


def allocate_budget(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Add each source's ``target`` by water-filling: raise the words per unit weight until the budget is allocated."""
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    max_target = (F.col("source_size") * max_copies).cast("double")
    level = 0.0
    while True:
        is_capped = max_target <= weight * level
        remaining_budget = F.sum("source_size") * float(budget) - F.sum(
            F.when(is_capped, max_target).otherwise(0)
        )
        next_level = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.withColumn("target", F.least(max_target, weight * level))
        level = next_level


def _compute_inclusion_rates(histogram: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute each source's full repeats, remaining words to sample, and inclusion probability per unit of measure.

    Assuming that all documents above a measure threshold are always included gives a lower bound on the rate, which
    is exact at the true threshold. The rate is therefore the maximum over all thresholds.
    """
    full_repeats = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    quotas = targets.select(
        F.struct("source").alias("group"),
        "source_size",
        "target",
        full_repeats.alias("whole"),
        (F.col("target") - full_repeats * F.col("source_size")).alias("remainder"),
    )
    by_measure = Window.partitionBy("group").orderBy("measure")
    words_above = F.sum("words").over(Window.partitionBy("group")) - F.sum(
        "words"
    ).over(by_measure)
    mass = F.sum(F.col("words") * F.col("measure")).over(by_measure)
    thresholds = histogram.filter("measure IS NOT NULL").select(
        "group", words_above.alias("certain"), mass.alias("mass")
    )
    rate = F.max(F.try_divide(F.col("remainder") - F.col("certain"), "mass"))
    return (
        quotas.join(thresholds, "group", "left")
        .groupBy(*quotas.columns)
        .agg(rate.alias("rate"))
    )


def _convert_to_document_units(
    units: DataFrame, rates: DataFrame, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Set each non-empty document's size to 1 and each source's quota to its expected number of sampled documents."""
    non_empty = units.filter("size > 0").withColumn("size", F.lit(1))
    counts = non_empty.groupBy("group", "measure").count().join(rates, "group")
    expected_count = F.round(F.sum(F.col("count") * _inclusion_probability()))
    return non_empty, scratch.keep(
        counts.groupBy("group", "rate").agg(expected_count.alias("remainder"))
    )


def _compute_rank_cutoffs(
    units: DataFrame, rates: DataFrame, scratch: Scratch
) -> DataFrame:
    """Compute each source's rank cutoff. Documents with a rank at or above it are excluded from the sample."""
    ranked = (
        join_lookup(units, rates, ["group"], "inner")
        .withColumn("rank", _sampling_rank())
        .filter("rank IS NOT NULL")
    )
    ranked = ranked.select("group", "size", "rank", F.col("remainder").alias("wanted"))

    def remaining_quota(order_col: str) -> Column:
        return F.col("wanted") - (
            F.sum("words").over(Window.partitionBy("group").orderBy(order_col))
            - F.col("words")
        )

    for bins_per_unit in _SLICES:
        ranked = ranked.withColumn("slice", F.floor(F.col("rank") * bins_per_unit))
        bins = ranked.groupBy("group", "wanted", "slice").agg(
            F.sum("size").alias("words")
        )
        cutoff_bins = scratch.keep(
            bins.withColumn("wanted", remaining_quota("slice")).filter(
                "wanted >= 0 AND wanted < words"
            )
        )
        ranked = scratch.keep(
            join_lookup(
                ranked.drop("wanted"),
                cutoff_bins.drop("words"),
                ["group", "slice"],
                "inner",
            )
        )

    rank_totals = ranked.groupBy("group", "wanted", "slice", "rank").agg(
        F.sum("size").alias("words")
    )
    overshoots = F.col("words") / 2 > remaining_quota("rank")
    bound = F.when(overshoots, F.col("rank")).otherwise(
        (F.col("slice") + 1) / _SLICES[-1]
    )
    return (
        rank_totals.withColumn("bound", bound)
        .groupBy("group")
        .agg(F.min("bound").alias("cutoff"))
    )


def _inclusion_probability() -> Column:
    return F.least(F.greatest(F.col("rate") * F.col("measure"), F.lit(0.0)), F.lit(1.0))


def _sampling_rank() -> Column:
    """Return the log ratio of draw odds to inclusion odds, or null for a document that cannot be sampled."""
    return F.when(
        _inclusion_probability() < 1,
        F.col("draw") - _log_odds(_inclusion_probability()),
    ).otherwise(_ALWAYS_INCLUDED_RANK)


def _log_odds(probability: Column) -> Column:
    return F.log(probability) - F.log1p(-probability)
