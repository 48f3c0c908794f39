from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gridmart.llm import queries
from gridmart.llm.components import merge_components
from gridmart.llm.minmax import build_shingle_sets, compute_signatures
from gridmart.llm.near_dedup import NearDuplicates
from tests.llm.corpus import documents, sort_rows, edge_case_rows, generate_text


def brute_force_components(rows: list[tuple], width: int) -> list[tuple]:
    """Return ``doc_id, n_shingles, component_id`` using exact Jaccard similarity of all pairs that share a shingle."""
    tokenized = [(row[1] or "").encode().lower().split() for row in rows]
    sets = [
        {tuple(doc[i : i + width]) for i in range(max(len(doc) - width + 1, bool(doc)))}
        for doc in tokenized
    ]
    inverted_index = defaultdict(list)
    components = [{i} for i in range(len(rows))]
    for i, shingles in enumerate(sets):
        for j, overlap in Counter(
            j for shingle in shingles for j in inverted_index[shingle]
        ).items():
            if (
                100 * overlap >= 80 * (len(shingles) + len(sets[j]) - overlap)
                and j not in components[i]
            ):
                merged = components[i] | components[j]
                for member in merged:
                    components[member] = merged
        for shingle in shingles:
            inverted_index[shingle].append(i)
    member_ids = [
        {rows[member][0] for member in component} - {None} for component in components
    ]
    return [
        (row[0], len(shingles), min(ids, default=None))
        for row, shingles, ids in zip(rows, sets, member_ids)
    ]


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def edge_case_texts() -> list[str]:
    """Return a near-threshold cluster, a long transitive chain, texts sharing boilerplate, and boundary pairs."""
    rng = random.Random(3)
    chain = generate_text(21, 900).split()
    boundary_words = generate_text(24, 104).split()
    return [
        *(
            apply_random_edits(generate_text(20, 100), rng.randint(1, 4), rng)
            for _ in range(300)
        ),
        *(" ".join(chain[start : start + 100]) for start in range(0, 800, 8)),
        *(
            f"{generate_text(22, 90)} {generate_text(100 + i, rng.randint(8, 40))}"
            for i in range(200)
        ),
        *(" ".join(boundary_words[:size]) for size in (104, 84)),
        " ".join(boundary_words[-83:]),
        "Few Words",
        "few\nwords",
        "few words more",
        "É",
        "é",
    ]


def test_components_match_brute_force(spark, corpus_dir):
    rows = (
        queries.read_corpus_table(spark, corpus_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [(*row, row[0] == row[2]) for row in brute_force_components(rows, 4)]
    assert sort_rows(queries.near_dedup(spark, corpus_dir).collect()) == sort_rows(
        expected
    )
    assert sum(row[3] for row in expected) < len({row.text for row in rows})


def test_edge_cases_match_brute_force_with_small_tiles(spark, scratch):
    rows = edge_case_rows() + list(enumerate(edge_case_texts(), 100))
    result = NearDuplicates(tile_shingles=3000).components(
        documents(spark, rows), scratch
    )
    assert sort_rows(result.drop("kept").collect()) == sort_rows(
        brute_force_components(rows, 5)
    )
    assert result.filter(
        F.col("kept") != F.col("doc_id").eqNullSafe(F.col("component_id"))
    ).isEmpty()


def test_deduplicates_to_one_full_row_per_component(spark, scratch):
    text = generate_text(1, 200)
    docs = documents(
        spark,
        [
            (3, text),
            (3, text),
            (5, f"{text} more"),
            (None, text),
            (6, None),
            (7, ""),
            (8, "other"),
        ],
    )
    deduped_df = NearDuplicates().drop(docs, scratch)
    assert deduped_df.columns == docs.columns
    assert sorted(row[:2] for row in deduped_df.collect()) == [
        (3, text),
        (6, None),
        (7, ""),
        (8, "other"),
    ]


def test_min_and_max_hashes_each_estimate_jaccard_similarity():
    words = [f"w{i}" for i in range(200)]
    sig_a, sig_b = compute_signatures(
        build_shingle_sets(pa.array([" ".join(words[:160]), " ".join(words[40:])]), 1),
        8000,
    )
    assert (sig_a[:4000] < sig_a[4000:]).all()
    assert [np.mean(half) for half in np.split(sig_a == sig_b, 2)] == pytest.approx(
        [0.6, 0.6], abs=0.03
    )


def test_long_paths_merge_into_connected_components(spark, scratch):
    vertices = spark.range(400).select("id", F.xxhash64("id").alias("component"))
    edges = (
        spark.range(399)
        .filter("id != 249")
        .select(F.xxhash64("id"), F.xxhash64(F.col("id") + 1))
    )
    sizes = merge_components(vertices, edges, scratch).groupBy("component").count()
    assert sorted(row["count"] for row in sizes.collect()) == [150, 250]


def test_empty_input(spark, scratch):
    assert NearDuplicates().components(documents(spark, []), scratch).collect() == []
