from __future__ import annotations

from collections import Counter
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from gridmart.llm import queries
from gridmart.llm.mixing import allocate_copies, cycled_weights, repeat_rows
from gridmart.operators import frames
from tests.llm.corpus import (
    assert_no_python_udfs,
    documents,
    sort_rows,
    edge_case_rows,
    generate_text,
    split_words,
)

WEIGHTS = cycled_weights((5, 2, 1))


def expected_targets(sizes: Counter) -> dict:
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source or "")),
            cycle((5, 2, 1)),
        )
    )
    capped = {}
    while True:
        scale = (sizes.total() - sum(capped.values())) / sum(weights.values())
        newly_capped = {
            source: 3 * sizes[source]
            for source in weights
            if weights[source] * scale > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | {
                source: weight * scale for source, weight in weights.items()
            }
        capped |= newly_capped
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in newly_capped
        }


def assert_meets_targets(docs, allocations):
    """Assert that each source meets its target, given rows of source, size, source size, target and copies."""
    sizes = Counter()
    for row in docs.collect():
        sizes[row.source] += len(split_words(row.text))
    assert len(allocations) == docs.count()
    for source, target in expected_targets(sizes).items():
        rows = [row for row in allocations if row.source == source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in rows
        )
        assert (
            abs(sum(row.size * row.copies for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )
        min_copies = target // max(sizes[source], 1)
        assert all(
            (
                min_copies <= row.copies <= min(min_copies + 1, 3)
                if row.size
                else row.copies == 0
            )
            for row in rows
        )


def test_sources_meet_their_targets(spark, corpus_dir):
    result = queries.source_mix(spark, corpus_dir)
    assert_meets_targets(
        queries.read_corpus_table(spark, corpus_dir, "documents"), result.collect()
    )
    assert result.filter("taken != size * copies").isEmpty()
    assert_no_python_udfs(result)


def test_edge_case_rows_and_capped_sources(spark, scratch):
    docs = documents(spark, [*edge_case_rows(), (30, None, "en", "wordless")])
    allocated = allocate_copies(docs, WEIGHTS, scratch)
    assert_meets_targets(
        docs,
        allocated.select(
            "row.source", "size", "source_size", "target", "copies"
        ).collect(),
    )
    mixed_df = repeat_rows(allocated)
    assert mixed_df.columns == docs.columns
    assert Counter(mixed_df.collect()) == Counter(
        row.row for row in allocated.collect() for _ in range(row.copies)
    )


def test_allocation_is_deterministic_across_partitioning_and_join_strategies(
    spark, scratch, monkeypatch
):
    docs = documents(
        spark,
        [
            (n, generate_text(n, 5 + n % 40), "en", f"s{min(n % 6, 3)}")
            for n in range(600)
        ],
    )
    expected = sort_rows(
        allocate_copies(docs, WEIGHTS, scratch).select("row.doc_id", "copies").collect()
    )
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(frames, "HOT_KEY_ROWS", 120)
    rerun_df = allocate_copies(docs.repartition(5), WEIGHTS, scratch)
    assert sort_rows(rerun_df.select("row.doc_id", "copies").collect()) == expected


def test_inclusion_probability_is_proportional_to_size_and_capped_at_one(
    spark, scratch
):
    sizes = [2] * 3000 + [8] * 3000 + [1024] * 5
    docs = documents(
        spark, [(i, "w " * size, "en", "only") for i, size in enumerate(sizes)]
    )
    allocated = allocate_copies(docs, WEIGHTS, scratch, budget=0.5)
    size_stats = (
        allocated.groupBy("size", "probability")
        .agg(F.avg("copies").alias("taken"))
        .orderBy("size")
        .collect()
    )
    rate = (sum(sizes) / 2 - 5 * 1024) / (3000 * 4 + 3000 * 64)
    assert [row.probability for row in size_stats] == pytest.approx(
        [2 * rate, 8 * rate, 1]
    )
    assert [row.taken for row in size_stats] == pytest.approx(
        [2 * rate, 8 * rate, 1], abs=0.02
    )


@pytest.mark.parametrize("seed", [0, 1])
def test_fixed_count_sample_size_equals_sum_of_probabilities(spark, scratch, seed):
    rows = [(i, "w " * (i % 37), "en", ("a", "b", None)[i % 3]) for i in range(900)]
    docs = documents(
        spark, [*rows, (900, "w " * 800, "en", "a"), (901, None, "en", "wordless")]
    )
    allocated = allocate_copies(
        docs, WEIGHTS, scratch, budget=0.3, seed=seed, fixed_count=True
    ).collect()
    for source in ("a", "b", None, "wordless"):
        source_rows = [row for row in allocated if row.row.source == source]
        assert sum(row.copies for row in source_rows) == round(
            sum(row.probability for row in source_rows)
        )
    assert {
        (row.probability, row.copies) for row in allocated if row.probability in (0, 1)
    } == {(0, 0), (1, 1)}


def test_empty_input(spark, scratch):
    assert (
        repeat_rows(allocate_copies(documents(spark, []), WEIGHTS, scratch)).collect()
        == []
    )
