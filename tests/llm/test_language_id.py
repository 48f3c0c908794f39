from __future__ import annotations

from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridmart.llm import queries
from gridmart.llm.chain_crf import forward_backward
from gridmart.llm.documents import assign_fold
from gridmart.llm.language_id import fit_language_model, identify_languages
from tests.llm.corpus import documents, edge_case_rows, generate_text

# Two synthetic languages with overlapping alphabets.
LETTERS = {"aa": "abcdefgh", "zz": "fghxyzäö"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_text(seed, 40, letters), lang)
        for lang, letters in LETTERS.items()
        for seed in range(150)
    ]
    return fit_language_model(
        documents(
            spark, [*rows, (None, None, "xx"), (1, "12", "xx"), (2, "word", None)]
        )
    )


def test_identifies_held_out_documents_without_label_leakage(
    spark, corpus_dir, tmp_path
):
    docs = queries.read_corpus_table(spark, corpus_dir, "documents")
    masked_df = docs.withColumn(
        "lang", F.when(assign_fold(4) == 2, "hidden").otherwise(F.col("lang"))
    )
    masked_df.write.parquet(f"{tmp_path}/documents.parquet")
    rows = (
        queries.language_id(spark, str(tmp_path))
        .filter("held_out")
        .join(docs, "doc_id")
        .collect()
    )
    assert (
        len(rows) > 200 and np.mean([row.lang_pred == row.lang for row in rows]) > 0.97
    )
    assert {row.lang_pred for row in rows} == {row.lang for row in rows}


def test_forward_backward_matches_enumeration():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 2, 2, 7, 8, 11])
    scores = rng.normal(size=(11, 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros((11, 3))
    counts = np.zeros((3, 3))
    log_partition = 0.0
    for start, end in pairwise(offsets):
        positions, paths = np.arange(start, end), [
            np.array(path, int) for path in product(range(3), repeat=end - start)
        ]
        weights = np.exp(
            [
                scores[positions, path].sum() + transitions[path[:-1], path[1:]].sum()
                for path in paths
            ]
        )
        log_partition += np.log(weights.sum())
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[positions, path] += probability
            np.add.at(counts, (path[:-1], path[1:]), probability)
    for actual, expected in zip(
        forward_backward(scores, offsets, transitions),
        (marginals, counts, log_partition),
    ):
        assert actual == pytest.approx(expected)


def test_detects_language_switches(spark, model):
    segments = [("aa", 30), ("zz", 12), ("aa", 8), ("zz", 30_000)]
    text = " ".join(
        generate_text(900 + size, size, LETTERS[lang]) for lang, size in segments
    )
    row = identify_languages(documents(spark, [(1, text.upper())]), model).first()
    assert (
        model.languages == ["aa", "zz"]
        and model.transitions[0, 0] > model.transitions[0, 1]
    )
    assert row.lang_pred == "zz" and row.score > 0.99
    assert [span.lang for span in row.spans] == [lang for lang, _ in segments]
    assert [span.first_word for span in row.spans] == pytest.approx(
        [0, 30, 42, 50], abs=1
    )


def test_edge_case_rows(spark, model):
    predictions = identify_languages(
        documents(spark, edge_case_rows()), model
    ).collect()
    for row, (doc_id, text, *_) in zip(predictions, edge_case_rows(), strict=True):
        assert row.doc_id == doc_id
        if any(map(str.isalpha, text or "")):
            assert row.lang_pred in LETTERS and 0.5 <= row.score <= 1
        else:
            assert row[1:] == ("und", 0.0, [])


def test_empty_input(spark, model):
    empty_df = documents(spark, [])
    assert identify_languages(empty_df, model).collect() == []
    assert (
        identify_languages(
            documents(spark, [(1, "word")]), fit_language_model(empty_df)
        )
        .first()
        .lang_pred
        == "und"
    )
