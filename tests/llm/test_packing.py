from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations_with_replacement, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridmart.llm import queries
from gridmart.llm.configuration_lp import (
    best_fit_decreasing,
    volume_lower_bound,
    plan_bins,
    price_configurations,
)
from gridmart.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from gridmart.llm.tokens import Encoder
from tests.llm.corpus import documents, sort_rows, edge_case_rows


def expected_pieces(rows: list[tuple], capacity: int) -> list[tuple]:
    """Return ``doc_id, piece, start, length, ids_crc32, ids`` for each chunk, calling the tokenizer directly."""
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path())
    chunks = []
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, (start, end) in enumerate(
            pairwise([0, *range(len(ids), 0, -capacity)[::-1]])
        ):
            tokens = ids[start:end]
            chunks.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    len(tokens),
                    zlib.crc32(np.array(tokens, "<u4")),
                    tokens,
                )
            )
    return chunks


def count_sequences(packed_rows: list, capacity: int) -> int:
    """Return the number of sequences, asserting that none has a gap or exceeds ``capacity``."""
    sequences = defaultdict(list)
    for row in packed_rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert (
            offsets == tuple(accumulate(lengths[:-1], initial=0))
            and sum(lengths) <= capacity
        )
    return len(sequences)


def test_chunks_match_tokenizer_and_are_tightly_packed(spark, corpus_dir):
    rows = (
        queries.read_corpus_table(spark, corpus_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    packed_rows = queries.sequence_packing(spark, corpus_dir).collect()
    assert sorted(row[:5] for row in packed_rows) == sorted(
        chunk[:5] for chunk in expected_pieces(rows, 2048)
    )
    histogram = np.bincount([row.length for row in packed_rows], minlength=2049)
    assert count_sequences(packed_rows, 2048) <= min(
        best_fit_decreasing(histogram).total(), 1.01 * volume_lower_bound(histogram)
    )


def test_edge_case_rows_round_trip(spark, scratch):
    rows = edge_case_rows() + [
        (100 + i, " a" * size)
        for i, size in enumerate([62, 63, 64, 127, 128] + [20] * 300)
    ]
    chunks_df = chunk_documents(
        documents(spark, rows), queries.get_tokenizer_path(), capacity=64
    )
    packed_df = pack_chunks(chunks_df, scratch, 64, lane_pieces=40)
    expected = expected_pieces(rows, 64)
    actual = packed_df.collect()
    assert sort_rows(row[:6] for row in actual) == sort_rows(expected)
    assert sort_rows(actual) == sort_rows(
        pack_chunks(chunks_df.repartition(5), scratch, 64, 40).collect()
    )

    sequences = assemble_sequences(packed_df).collect()
    assert len(sequences) == count_sequences(actual, 64)
    unpacked = [
        (doc_id, row.ids[start:end])
        for row in sequences
        for doc_id, (start, end) in zip(row.doc_ids, pairwise([*row.offsets, None]))
    ]
    assert sort_rows(unpacked) == sort_rows((chunk[0], chunk[5]) for chunk in expected)


def test_heavily_duplicated_row_is_distributed_across_tasks(
    spark, scratch, separate_tasks
):
    docs = documents(spark, [(None, "the same")] * 2000)
    chunks_df = chunk_documents(
        docs, queries.get_tokenizer_path(), capacity=30
    ).repartition(20)
    packed_rows = (
        pack_chunks(chunks_df, scratch, 30)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert len(packed_rows) == 2000 and count_sequences(packed_rows, 30) == 200
    assert max(Counter(row.task for row in packed_rows).values()) < 1000


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_ids_match_reference_tokenizer(name):
    parts = [
        *" " * 8,
        *"\n\t\r\x00\x1c\x85\xa0 　'’.é漢🙂٣",
        "the",
        "'s",
        "'ll",
        "12",
        "ing",
        "<|endoftext|>",
    ]
    rng = random.Random(0)
    path = Path(queries.get_tokenizer_path()).with_name(name)
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(5000)]
    expected = Tokenizer.from_file(str(path)).encode_batch(
        texts, add_special_tokens=False
    )
    actual = Encoder(path.read_text("utf-8")).encode(pa.array(texts))
    assert [ids.tolist() for ids in actual] == [encoding.ids for encoding in expected]


def test_pricing_finds_highest_value_configurations():
    prices = np.zeros(21)
    prices[[3, 5, 8, 11]] = [0.14, 0.27, 0.38, 0.6]
    feasible = [
        c
        for n in range(1, 7)
        for c in combinations_with_replacement([3, 5, 8, 11], n)
        if sum(c) <= 20
    ]
    best_values = [
        max(prices[list(c)].sum() for c in feasible if length in c)
        for length in (3, 5, 8, 11)
    ]
    assert [
        prices[list(c)].sum() for c in price_configurations(prices)
    ] == pytest.approx(best_values)


@pytest.mark.parametrize("scale", [1, 100, 10**9])
def test_configuration_lp_solves_best_fit_worst_case(scale):
    histogram = np.bincount([51, 27, 26, 23, 23], minlength=101) * 6 * scale
    assert best_fit_decreasing(histogram).total() == 11 * scale
    assert plan_bins(histogram).total() <= 9.001 * scale


@pytest.mark.parametrize("most", [1, 2, 30, 10**10])
def test_bin_plan_has_exactly_one_slot_per_item(most):
    histogram = np.append(0, np.random.default_rng(most).integers(0, most, 200))
    slot_counts = Counter()
    for configuration, count in plan_bins(histogram).items():
        assert 0 < sum(configuration) <= 200 and count > 0
        for length in configuration:
            slot_counts[length] += count
    assert [slot_counts[length] for length in range(201)] == histogram.tolist()


def test_empty_input(spark, scratch):
    assert (
        pack_chunks(
            chunk_documents(documents(spark, []), queries.get_tokenizer_path()), scratch
        ).collect()
        == []
    )
