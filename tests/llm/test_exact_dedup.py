from __future__ import annotations

from pyspark.sql import functions as F

from gridmart.llm import queries
from gridmart.llm.definitions import DUPLICATE_GROUPS_SQL
from gridmart.llm.exact_dedup import drop_exact_duplicates, group_exact_duplicates
from tests.llm.corpus import (
    assert_agrees_with_sql,
    documents,
    sort_rows,
    edge_case_rows,
    split_words,
)

WHITESPACE_VARIANTS = [
    (20, "ab c"),
    (21, "a b\tc"),
    (22, " abc\n"),
    (None, "a  bc"),
    (23, "a bc"),
    (24, "ABC"),
]
LARGE_GROUP = [(1000 + i, "the same" + " " * (i % 3)) for i in range(3000)]


def test_duplicate_groups_match_reference_sql(spark, corpus_dir):
    result = queries.exact_dedup(spark, corpus_dir)
    assert_agrees_with_sql(
        result,
        DUPLICATE_GROUPS_SQL,
        queries.read_corpus_table(spark, corpus_dir, "documents"),
    )
    assert result.filter("NOT kept").count() > 50


def test_handles_edge_cases_ties_and_skewed_group(spark, scratch):
    docs = documents(
        spark, edge_case_rows() + WHITESPACE_VARIANTS + LARGE_GROUP
    ).repartition(7)
    result = group_exact_duplicates(docs, scratch, salts=4).withColumnRenamed(
        "digest", "text_sha256"
    )
    assert_agrees_with_sql(result, DUPLICATE_GROUPS_SQL, docs)
    assert result.filter("doc_id = 20").first()[1:4] == (21, 4, False)


def test_hash_collisions_do_not_merge_distinct_texts(spark, scratch):
    docs = documents(spark, edge_case_rows() + WHITESPACE_VARIANTS)
    weak_hash_df = group_exact_duplicates(
        docs, scratch, digest=lambda content: F.length(content) % 2
    ).drop("digest")
    assert sort_rows(weak_hash_df.collect()) == sort_rows(
        group_exact_duplicates(docs, scratch).drop("digest").collect()
    )


def test_keeps_one_complete_row_per_distinct_text(spark, scratch):
    rows = edge_case_rows() + WHITESPACE_VARIANTS
    docs = documents(spark, rows)
    deduped = drop_exact_duplicates(docs, scratch)
    assert deduped.columns == docs.columns
    deduped = deduped.collect()
    assert set(deduped) <= set(docs.collect())
    assert sorted("".join(split_words(row.text)) for row in deduped) == sorted(
        {"".join(split_words(row[1])) for row in rows}
    )
    assert {3, 4, 7, 21} <= {row.doc_id for row in deduped}


def test_handles_empty_input(spark, scratch):
    docs = documents(spark, [])
    assert (
        group_exact_duplicates(docs, scratch).collect()
        == drop_exact_duplicates(docs, scratch).collect()
        == []
    )
