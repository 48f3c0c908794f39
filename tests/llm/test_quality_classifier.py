from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gridmart.llm import queries
from gridmart.llm.boosting import fit_forest, sigmoid
from gridmart.llm.documents import assign_fold
from gridmart.llm.quality_classifier import (
    drop_low_quality_documents,
    fit_classifier,
    quality_score,
    statistics,
)
from tests.llm.corpus import documents, sort_rows, edge_case_rows, generate_text, table
from tests.support.session import get_shared_tables_path

LABELS_SCHEMA = "doc_id long, quality int"


def test_classifies_held_out_documents_accurately(spark):
    data_dir = get_shared_tables_path("sf0.1")
    held_out_df = queries.quality_classifier(spark, data_dir).filter("held_out")
    labelled_df = held_out_df.join(
        queries.read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    acceptance_rates = dict(
        labelled_df.groupBy("quality").agg(F.avg("predicted")).collect()
    )
    assert acceptance_rates[1] > 0.99 and acceptance_rates[0] < 0.03


def test_held_out_labels_do_not_affect_predictions(spark, corpus_dir, tmp_path):
    flipped = F.when(assign_fold(3) == 1, 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels = queries.read_corpus_table(spark, corpus_dir, "labels").withColumn(
        "quality", flipped
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    docs = queries.read_corpus_table(spark, corpus_dir, "documents")
    docs.select("doc_id", "text").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected, actual = (
        queries.quality_classifier(spark, path).collect()
        for path in (corpus_dir, str(tmp_path))
    )
    assert sort_rows(expected) == sort_rows(actual)


def test_forest_learns_feature_interaction_and_matches_naive_traversal():
    rows = np.random.default_rng(0).random((4000, 3))
    labels = ((rows[:, 0] > 0.3) ^ (rows[:, 2] > 0.6)).astype(float)
    forest = fit_forest(rows[:3000], labels[:3000], n_trees=20)
    assert np.mean((forest.probabilities(rows[3000:]) >= 0.5) == labels[3000:]) > 0.98

    def traverse_tree(row, features, thresholds, leaves):
        node = 0
        while node < len(features):
            node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
        return leaves[node - len(features)]

    trees = list(zip(forest.features, forest.thresholds, forest.leaves))
    margins = np.array(
        [
            forest.prior + sum(traverse_tree(row, *tree) for tree in trees)
            for row in rows[:50]
        ]
    )
    assert forest.probabilities(rows[:50]) == pytest.approx(sigmoid(margins))


def test_statistics_cover_full_text_and_ignore_adjacent_rows():
    texts = [row[1] for row in edge_case_rows()] + ["a a", "a b"]
    unbatched_stats = [statistics(pa.array([text], pa.string()))[0] for text in texts]
    assert np.array_equal(statistics(pa.array(texts)), unbatched_stats)
    long_text = generate_text(1, 50_000)
    assert (
        np.diff(statistics(pa.array([f"{long_text} a", f"{long_text} #"])), axis=0) != 0
    ).any()


def test_edge_case_rows_and_labels(spark):
    clean = [(100 + i, generate_text(i, 60)) for i in range(40)]
    low_quality = [
        (200 + i, generate_text(i, 60).replace(" ", "$$$ ")) for i in range(40)
    ]
    dirty_labels = [
        (None, 1),
        (1, None),
        (7, 1),
        (7, 1),
        (8, 0),
        (8, 1),
        (9, 7),
        (999, 0),
    ]
    labels = table(
        spark,
        dirty_labels + [(row[0], int(row[0] < 200)) for row in clean + low_quality],
        LABELS_SCHEMA,
    )
    docs = documents(spark, edge_case_rows() + clean + low_quality)
    model = fit_classifier(docs, labels, max_rows=60)
    scores = docs.select("doc_id", quality_score(model, F.col("text"))).collect()
    assert len(scores) == docs.count() and all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[1] == dict(scores)[2]
    filtered_df = drop_low_quality_documents(docs, model)
    assert filtered_df.columns == docs.columns
    assert sorted(
        row.doc_id for row in filtered_df.filter("doc_id BETWEEN 100 AND 300").collect()
    ) == list(range(100, 140))


def test_keeps_all_documents_when_trained_without_labels(spark):
    docs = documents(spark, edge_case_rows())
    empty_df = documents(spark, [])
    model = fit_classifier(empty_df, table(spark, [], LABELS_SCHEMA))
    assert drop_low_quality_documents(docs, model).count() == docs.count()
    assert drop_low_quality_documents(empty_df, model).collect() == []
