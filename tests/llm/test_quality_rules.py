from __future__ import annotations

import random
from fractions import Fraction
from math import comb

import pytest
from pyspark.sql import functions as F

from gridmart.llm import queries
from gridmart.llm.definitions import BASE_QUALITY_COUNTS_SQL
from gridmart.llm.quality_rules import Rule, apply_rules, binomial_p_value, calibrate
from tests.llm.corpus import (
    assert_agrees_with_sql,
    assert_no_python_udfs,
    documents,
    edge_case_rows,
    generate_text,
    table,
)

LABELS_SCHEMA = "doc_id long, quality int"


def test_counts_match_sql_and_high_quality_documents_are_kept(spark, corpus_dir):
    result = queries.quality_rules(spark, corpus_dir)
    assert_agrees_with_sql(
        result,
        BASE_QUALITY_COUNTS_SQL,
        queries.read_corpus_table(spark, corpus_dir, "documents"),
    )
    assert_no_python_udfs(result)
    assert result.filter("base_failed AND kept").isEmpty()
    calibrated_df = result.filter("NOT base_failed AND tolerance IS NOT NULL")
    labelled_df = calibrated_df.join(
        queries.read_corpus_table(spark, corpus_dir, "labels"), "doc_id"
    )
    acceptance_rates = dict(
        labelled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert acceptance_rates[1] > 0.98 and acceptance_rates[0] < 0.1


def test_edge_case_rows_and_repetitive_text(spark, scratch):
    rng = random.Random(1)
    repetitive = [
        "".join(rng.choices(["a ", "b ", "a\n", " \n", "<#> "], k=size))
        for size in range(0, 90, 2)
    ]
    docs = documents(
        spark,
        edge_case_rows() + list(enumerate(repetitive + ["x " * 30_000, "x " * 6], 100)),
    )
    labels = table(
        spark,
        [(None, 1), (4, None), (7, 1), (7, 1), (8, 0), (8, 1), (9, 5)],
        LABELS_SCHEMA,
    )
    result = apply_rules(docs, labels, scratch)
    assert_agrees_with_sql(result, BASE_QUALITY_COUNTS_SQL, docs)
    assert result.filter("tolerance IS NOT NULL OR kept = base_failed").isEmpty()


def test_calibrated_rules_apply_only_to_strata_with_enough_labels(spark, scratch):
    clean = [(i, generate_text(i, 30), None if i < 100 else "few") for i in range(110)]
    low_quality = [
        (200 + i, generate_text(i, 30).replace(" ", " | "), lang)
        for i, lang in enumerate([None, "few"])
    ]
    labels = [(row[0], 1) for row in clean] + [(row[0], 0) for row in low_quality]
    result = apply_rules(
        documents(spark, clean + low_quality),
        table(spark, labels, LABELS_SCHEMA),
        scratch,
    )
    assert [
        (row.doc_id, row.failed_rules) for row in result.filter("NOT kept").collect()
    ] == [(200, "symbols")]


def test_false_rejection_rate_is_bounded_in_every_stratum(spark):
    # Values are uniform in [0, 1] and negatives outnumber positives, so only the false rejection bound
    # prevents a lower cutoff.
    rng = random.Random(2)
    rows = [(i, str(i % 21), rng.random(), False) for i in range(42_000)]
    metrics_df = table(
        spark, rows, "doc_id long, stratum string, value double, base_failed boolean"
    )
    labels = table(spark, [(i, int(i % 4 == 0)) for i in range(42_000)], LABELS_SCHEMA)
    calibrations = calibrate(
        metrics_df, labels, [Rule("value", "value", 1.0)], 0.3, 0.95
    ).collect()
    assert len(calibrations) == 21
    assert all(
        0.1 < 1 - row.tolerance <= 0.3 and row.p_value <= 0.05 / 21
        for row in calibrations
    )


def test_binomial_tail_is_exact(spark):
    cases = [
        (0, 1),
        (0, 59),
        (1, 21),
        (3, 100),
        (20, 500),
        (21, 500),
        (280, 6000),
        (299, 6000),
    ]
    df = table(spark, [*cases, (5, 100), (0, 0)], "seen long, trials long")
    actual = [
        value
        for (value,) in df.select(
            binomial_p_value(F.col("seen"), F.col("trials"), 0.05)
        ).collect()
    ]
    expected = [
        float(Fraction(sum(comb(n, i) * 19 ** (n - i) for i in range(k + 1)), 20**n))
        for k, n in cases
    ]
    assert actual == pytest.approx([*expected, 1.0, 1.0], rel=1e-9)


def test_empty_input(spark, scratch):
    assert (
        apply_rules(
            documents(spark, []), table(spark, [], LABELS_SCHEMA), scratch
        ).collect()
        == []
    )
