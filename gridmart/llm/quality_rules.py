"""Quality rules whose cutoffs come with a statistical guarantee, in SQL functions only.

Two base rules are fixed: a document needs 10 words, of which at most 20% lie in repeated 5-word windows. Every
other rule has a nominal limit, and a stratum multiplies all of these by one *tolerance*, chosen on labelled
documents that played no part in writing the rules ("Learn then Test", Angelopoulos et al., 2021):

1. Each tolerance of a fixed grid gets the exact binomial p-value of "it rejects too many good documents".
2. Within a stratum the tolerances are nested, so they are tested in a fixed sequence, from lenient to strict, at
   no cost in confidence. Across strata the error probability is divided (Bonferroni).
3. All tolerances that pass are safe at once. The one that makes the fewest mistakes on the labels is used.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmart.llm.documents import (
    WORD_PATTERN,
    get_consistent_labels,
    let,
    text_or_empty,
)
from gridmart.operators.frames import join_lookup
from gridmart.sources.scratch import Scratch

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW_WORDS = 5

# The grid of tolerances: 1/4 to 64, in eight steps to each doubling.
_STEPS_PER_DOUBLING = 8
_STRICTEST_STEP, _MOST_LENIENT_STEP = -16, 48


class Rule(NamedTuple):
    """A SQL expression over the columns of `measure` that should not exceed ``limit`` times the tolerance."""

    name: str
    statistic: str
    limit: float


RULES = (
    Rule("symbols", "try_divide(n_symbols, n_words)", 0.1),
    Rule("capitals", "try_divide(n_capitals, word_chars)", 0.3),
    Rule("digits", "try_divide(n_digits, word_chars)", 0.3),
    Rule("long_words", "try_divide(word_chars, n_words)", 10.0),
    Rule("repeated_lines", "try_divide(n_dup_lines, n_lines)", 0.3),
)


def apply_rules(
    docs: DataFrame,
    labels: DataFrame,
    scratch: Scratch,
    stratum: str = "lang",
    rules: Sequence[Rule] = RULES,
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Every row's statistics (see `measure`), with ``tolerance``, ``failed_rules`` and the verdict ``kept``.

    With probability ``confidence``, in no stratum do the rules reject more than ``max_false_rejection`` of the good
    documents that pass the base rules, provided that the labelled ones are drawn like the others. Where the labels
    are too few to show that, the tolerance is null and only the base rules apply. Null is a stratum like any other.
    Null and empty texts fail the base rules. Repeated rows get the same verdict, and calibrate as one.
    """
    measured = scratch.keep(measure(docs, stratum))
    tolerances = scratch.keep(
        calibrate(measured, labels, rules, max_false_rejection, confidence)
    )
    lookup = tolerances.select(F.struct("stratum").alias("group"), "tolerance")
    judged = join_lookup(
        measured.withColumn("group", F.struct("stratum")), lookup, ["group"], "left"
    )
    failed = F.array_compact(
        F.array(
            *(
                F.when(_ratio_to_limit(rule) > F.col("tolerance"), rule.name)
                for rule in rules
            )
        )
    )
    return judged.select(
        *measured.columns,
        "tolerance",
        F.array_join(failed, ",").alias("failed_rules"),
        (~F.col("base_failed") & (F.size(failed) == 0)).alias("kept"),
    )


def measure(docs: DataFrame, stratum: str) -> DataFrame:
    """``doc_id``, ``stratum``, the counts that rules are made of, and ``base_failed``. No text is shuffled.

    ``word_chars`` counts code points in words, ``n_lines`` lines with a word, ``n_dup_lines`` those equal to an
    earlier one, and ``n_repeat_words`` the words in any window that the text holds more than once.
    """
    text = text_or_empty()
    split = docs.select(
        "doc_id",
        F.col(stratum).alias("stratum"),
        text.alias("text"),
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count("text", F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.when(
            F.size("words") > WINDOW_WORDS, _count_words_in_repeats(F.col("words"))
        ).otherwise(0),
        "n_lines": F.size("lines"),
        "n_capitals": F.regexp_count("text", F.lit(r"\p{Lu}")),
        "n_digits": F.regexp_count("text", F.lit("[0-9]")),
    }
    counted = split.select(
        "doc_id",
        "stratum",
        *(count.cast("long").alias(name) for name, count in counts.items()),
    )
    repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    return counted.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | repetitive
    )


def calibrate(
    measured: DataFrame,
    labels: DataFrame,
    rules: Sequence[Rule],
    max_false_rejection: float,
    confidence: float,
) -> DataFrame:
    """``stratum, tolerance, n_good, good_rejected, bad_kept, p_value`` where a tolerance can be certified.

    Of tolerances with equally few mistakes, the most lenient is taken.
    """
    severity = F.greatest(F.lit(0.0), *map(_ratio_to_limit, rules))
    labelled = (
        measured.filter(~F.col("base_failed"))
        .groupBy("doc_id", "stratum")
        .agg(F.max(severity).alias("severity"))
    )
    labelled = labelled.join(get_consistent_labels(labels), "doc_id")

    grid = [
        2 ** (step / _STEPS_PER_DOUBLING)
        for step in range(_STRICTEST_STEP, _MOST_LENIENT_STEP + 1)
    ]
    good = F.col("quality") == 1
    rejected = F.col("severity") > F.col("tolerance")
    trials = labelled.withColumn("tolerance", F.explode(F.lit(grid))).groupBy(
        "stratum", "tolerance"
    )
    outcomes = trials.agg(
        F.count_if(good).alias("n_good"),
        F.count_if(good & rejected).alias("good_rejected"),
        F.count_if(~good & ~rejected).alias("bad_kept"),
    ).withColumn(
        "p_value",
        binomial_p_value(F.col("good_rejected"), F.col("n_good"), max_false_rejection),
    )

    # A stricter tolerance never has a smaller p-value, so this filter stops at the sequence's first failure.
    n_strata = labelled.select("stratum").distinct().count()
    certified = outcomes.filter(F.col("p_value") <= (1 - confidence) / max(n_strata, 1))
    mistakes = F.col("good_rejected") + F.col("bad_kept")
    best = F.min_by(
        F.struct(*outcomes.columns[1:]), F.struct(mistakes, -F.col("tolerance"))
    )
    return (
        certified.groupBy("stratum").agg(best.alias("best")).select("stratum", "best.*")
    )


def binomial_p_value(seen: Column, trials: Column, rate: float) -> Column:
    """The probability of at most ``seen`` events in ``trials`` at this rate; 1 unless they are fewer than expected.

    Terms are summed from the largest down. Those beyond ten standard deviations are below double precision.
    """
    ways = _log_factorial(trials) - _log_factorial(seen) - _log_factorial(trials - seen)
    largest = F.exp(ways + seen * math.log(rate) + (trials - seen) * math.log1p(-rate))
    counts = F.sequence(
        F.greatest(seen - F.ceil(10 * F.sqrt(seen)) - 40, F.lit(0)), seen
    )
    odds = (1 - rate) / rate
    multiple = F.aggregate(
        counts,
        F.lit(0.0),
        lambda below, count: 1 + below * odds * count / (trials - count + 1),
    )
    return F.when(seen < trials * rate, largest * multiple).otherwise(1.0)


def _log_factorial(n: Column) -> Column:
    x = n.cast("double")
    stirling = (
        x * F.log(x)
        - x
        + F.log(2 * math.pi * x) / 2
        + 1 / (12 * x)
        - 1 / (360 * x**3)
        + 1 / (1260 * x**5)
    )
    return F.when(n <= 20, F.log(F.factorial(n.cast("int")))).otherwise(stirling)


def _ratio_to_limit(rule: Rule) -> Column:
    return F.expr(rule.statistic) / rule.limit


def _count_words_in_repeats(words: Column) -> Column:
    """Sorting puts equal windows side by side, so the work is n log n in the length of the text."""
    starts = F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS)

    def repeated_starts(ordered: Column) -> Column:
        def start_if_repeated(own: Column, at: Column) -> Column:
            return F.when(
                own["words"].isin(
                    *(F.get(ordered, at + step)["words"] for step in (-1, 1))
                ),
                own["start"],
            )

        return F.sort_array(F.array_compact(F.transform(ordered, start_if_repeated)))

    def covered(found: Column) -> Column:
        added = F.transform(
            found,
            lambda start, at: F.least(
                start - F.get(found, at - 1), F.lit(WINDOW_WORDS)
            ),
        )
        return F.aggregate(added, F.lit(0), lambda total, count: total + count)

    def count(windows: Column) -> Column:
        placed = F.transform(
            windows,
            lambda window, at: F.struct(window.alias("words"), at.alias("start")),
        )
        has_repeats = F.size(F.array_distinct(windows)) < F.size(windows)
        return F.when(
            has_repeats, let(let(F.sort_array(placed), repeated_starts), covered)
        ).otherwise(0)

    return let(
        F.transform(
            starts,
            lambda at: F.concat_ws(" ", *(words[at + i] for i in range(WINDOW_WORDS))),
        ),
        count,
    )
