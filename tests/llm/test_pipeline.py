from __future__ import annotations

from collections import Counter

import corpus_pipeline
from tests.llm.corpus import documents, edge_case_rows, generate_text, table

LABELS_SCHEMA = "doc_id long, quality int"


def test_each_stage_processes_previous_stage_output(spark, scratch, tmp_path):
    # The low-quality documents are synthetic.
    clean = [
        (100 + i, generate_text(100 + i, 120), "en", "large" if i % 5 else "a")
        for i in range(60)
    ]
    low_quality = [
        (200 + i, generate_text(200 + i, 120).replace(" ", "### "), "en", "a")
        for i in range(20)
    ]
    duplicates = [
        (300, clean[0][1], "en", "a"),
        (301, f"{clean[1][1]} more", "en", "a"),
    ]
    labels = [(row[0], int(row[0] < 200)) for row in clean[::2] + low_quality[::2]]
    table(spark, labels, LABELS_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")

    docs, id_counts = (
        documents(spark, edge_case_rows() + clean + low_quality + duplicates),
        {},
    )
    columns = docs.columns
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = scratch.keep(stage(spark, docs, str(tmp_path)))
        id_counts[name] = Counter(
            row.doc_id for row in docs.collect() if not row.asDict().get("piece")
        )

    synthetic_ids = set(range(100, 400))
    clean_ids = {row[0] for row in clean}
    assert id_counts["quality_classifier"].keys() & synthetic_ids == clean_ids | {
        300,
        301,
    }
    assert id_counts["exact_dedup"].keys() & synthetic_ids == clean_ids | {301}
    assert id_counts["near_dedup"].keys() & synthetic_ids == clean_ids
    assert (
        id_counts["quality_classifier"][7],
        id_counts["exact_dedup"][7],
        id_counts["near_dedup"][8],
    ) == (2, 1, 2)
    assert id_counts["source_mix"][100] == 3
    assert id_counts["sequence_packing"] == id_counts["source_mix"]


def test_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    table(spark, [], LABELS_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
