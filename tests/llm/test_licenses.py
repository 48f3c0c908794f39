from __future__ import annotations

import math

import pytest

from gridmart.llm import queries
from gridmart.llm.definitions import BASE_LICENSE_POSITIONS_SQL
from gridmart.llm.license_templates import TEMPLATES, Template
from gridmart.llm.licenses import compute_idf, scan_licenses
from tests.llm.corpus import (
    assert_agrees_with_sql,
    assert_no_python_udfs,
    documents,
    edge_case_rows,
    get_physical_plan,
    generate_text,
)

# Synthetic license notices.
NOTICES = [
    (20, "MIT License"),
    (
        21,
        "x mit\n\nLICENSE; Apache_license, mit mit license license general public license",
    ),
    (
        22,
        "submit license, mit licenses, license mit, general license public, émit license, MİT license",
    ),
    (23, "public license"),
    (24, f"{generate_text(1, 50_000)} GNU General Public License, version 3"),
    (25, "mit license " * 3000),
    (26, "Licensed under CC BY-NC 4.0."),
]


def test_base_license_positions_match_sql(spark, corpus_dir):
    result = queries.license_scan(spark, corpus_dir)
    assert_agrees_with_sql(
        result,
        BASE_LICENSE_POSITIONS_SQL,
        queries.read_corpus_table(spark, corpus_dir, "documents"),
    )
    assert result.filter("n_base > 0").count() > 5
    assert_no_python_udfs(result)
    assert "Exchange" not in get_physical_plan(result)


def test_edge_case_rows_and_notices(spark):
    docs = documents(spark, edge_case_rows() + NOTICES)
    result = scan_licenses(docs)
    assert_agrees_with_sql(result, BASE_LICENSE_POSITIONS_SQL, docs)
    actual = {row.doc_id: (row.labels, row.score) for row in result.collect()}
    assert actual[1] == actual[2] == actual[22] == actual[23] == ("", 0.0)
    assert actual[21] == ("apache,gpl,mit", 1.0)
    assert actual[24] == ("gpl,gpl-3.0", 1.0)
    assert actual[26] == ("cc-by-nc", 1.0)


@pytest.mark.parametrize("probes", [1, 3])
def test_each_template_matches_its_own_text(spark, probes):
    docs = documents(
        spark, [(i, f"see {template.text}") for i, template in enumerate(TEMPLATES)]
    )
    for row in scan_licenses(docs, probes=probes).collect():
        assert (1, TEMPLATES[row.doc_id].label, 1.0) in {
            (hit.start, hit.label, hit.score) for hit in row.matches
        }


def test_key_phrases_are_required_and_rare_words_have_higher_weight(spark):
    texts = [
        "common rare open terms",
        "other rare open terms",
        "common other open terms",
        "common rare open rules",
    ]
    docs = documents(spark, enumerate(texts + ["common"] * 20))
    result = scan_licenses(docs, [Template("own", "common rare [open terms]")])
    scores = dict(result.select("doc_id", "score").collect())
    assert 1 == scores[0] > scores[1] > scores[2] > scores[3] == 0


def test_idf_counts_each_word_once_per_document(spark):
    idf = compute_idf(
        documents(spark, [(1, "a A a"), (2, "b a"), (3, None)]), ["a", "c"]
    )
    assert idf == {"a": 1 + math.log(4 / 3), "c": 1 + math.log(4)}


def test_rejects_template_without_key_phrase(spark):
    with pytest.raises(ValueError, match="key phrase"):
        scan_licenses(documents(spark, []), [Template("loose", "no brackets")])


def test_empty_input(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
