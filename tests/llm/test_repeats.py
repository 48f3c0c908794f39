from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from gridmart.llm import queries
from gridmart.llm.batches import flatten_bytes
from gridmart.llm.repeats import Repeats
from gridmart.llm.suffix_array import find_occurrences
from tests.llm.corpus import documents, sort_rows, edge_case_rows, generate_text
from tests.support.session import get_shared_tables_path


def brute_force_repeat_removal(rows: list[tuple], min_length: int) -> list[tuple]:
    """Return ``doc_id, n_bytes, spans, kept`` by counting every sliding window of ``min_length`` bytes."""
    texts = [(row[1] or "").encode() for row in rows]
    window_counts = Counter(
        text[i : i + min_length]
        for text in texts
        for i in range(len(text) - min_length + 1)
    )
    results = []
    for row, text in zip(rows, texts):
        mask = bytearray(len(text))
        for i in range(len(text) - min_length + 1):
            if window_counts[text[i : i + min_length]] > 1:
                mask[i : i + min_length] = b"x" * min_length
        spans = [(run.start(), len(run[0])) for run in re.finditer(b"x+", mask)]
        results.append(
            (
                row[0],
                len(text),
                spans,
                bytes(byte for byte, removed in zip(text, mask) if not removed),
            )
        )
    return results


def find_maximal_repeats(
    texts: list[bytes], min_length: int
) -> dict[bytes, set[tuple[int, int]]]:
    """Map each maximal repeat to its positions. A repeat is maximal if extending it either way loses an occurrence."""
    occurrences = defaultdict(set)
    for doc_index, text in enumerate(texts):
        for start in range(len(text)):
            for end in range(start + min_length, len(text) + 1):
                occurrences[text[start:end]].add((doc_index, start))
    counts = Counter(
        {substr: len(positions) for substr, positions in occurrences.items()}
    )
    extensible = {
        part
        for substr in occurrences
        for part in (substr[1:], substr[:-1])
        if counts[part] == counts[substr]
    }
    return {
        substr: positions
        for substr, positions in occurrences.items()
        if len(positions) > 1 and substr not in extensible
    }


def run_repeat_removal(repeats, spark, rows, scratch):
    results = repeats.remove(documents(spark, rows), scratch).collect()
    return sort_rows(
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in results
    )


def test_removal_matches_brute_force(spark):
    data_dir = get_shared_tables_path("sf0.001")
    rows = (
        queries.read_corpus_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in brute_force_repeat_removal(rows, 200)
    ]
    assert sort_rows(queries.repeat_removal(spark, data_dir).collect()) == sort_rows(
        expected
    )


def test_edge_case_rows_and_boundary_conditions(spark, scratch):
    at_min, below_min, to_split = (
        generate_text(seed, 80)[:size]
        for seed, size in ((30, 200), (31, 199), (32, 300))
    )
    texts = [
        at_min,
        f"<{at_min}{at_min}>",
        f"({below_min})",
        f"[{below_min}]",
        to_split,
        to_split[:150],
        to_split[150:],
    ]
    texts += [
        "a" * 200,
        "b" * 201,
        "\x00" * 900,
        "é" * 101,
        "xy " * 40_000,
        generate_text(10, 120_000)[32_700:33_000],
    ]
    rows = edge_case_rows() + list(enumerate(texts, 100))
    assert run_repeat_removal(Repeats(), spark, rows, scratch) == sort_rows(
        brute_force_repeat_removal(rows, 200)
    )


def test_finds_all_repeats_with_high_frequency_anchors(spark, scratch):
    rng = random.Random(5)
    passage = generate_text(40, 12)
    noise = [
        "".join(rng.choices("ab", [9, 1], k=rng.randrange(60))) for _ in range(600)
    ]
    rows = [
        (i, noise[i] + passage[rng.randrange(30) :] + noise[-i]) for i in range(300)
    ]
    assert run_repeat_removal(
        Repeats(min_length=48, crowd=3), spark, rows, scratch
    ) == sort_rows(brute_force_repeat_removal(rows, 48))


@pytest.mark.parametrize("seed", range(20))
def test_suffix_array_scan_reports_every_maximal_repeat_with_all_occurrences(seed):
    rng = random.Random(seed)
    texts = [bytes(rng.choices(b"\x00ab", k=rng.randint(3, 30))) for _ in range(5)]
    data, offsets = flatten_bytes(pa.array(texts))
    occurrences = find_occurrences(data, offsets, np.ones(5, np.int64), 3, nested=True)
    actual = defaultdict(set)
    for start, length in zip(occurrences.start, occurrences.length):
        doc_index = np.searchsorted(offsets, start, "right") - 1
        actual[data[start : start + length].tobytes()].add(
            (doc_index, start - offsets[doc_index])
        )
    assert actual == find_maximal_repeats(texts, 3)
    assert np.array_equal(
        occurrences.count, np.bincount(occurrences.group)[occurrences.group]
    )


def test_groups_are_complete_maximal_repeats_with_all_occurrences(spark, scratch):
    passage = generate_text(50, 45)
    excerpt = generate_text(50, 45)[90:150]
    texts = [
        f"A{passage}B",
        f"C{passage}D",
        f"E{excerpt}F{excerpt}",
        passage[:120],
        "G" + "ab" * 20,
    ]
    groups = defaultdict(set)
    for row in (
        Repeats(min_length=30)
        .groups(documents(spark, enumerate(texts)), scratch)
        .collect()
    ):
        substr = texts[row.doc_id][row.start :][: row.length].encode()
        groups[substr, row.repeat_id, row.n_occurrences].add((row.doc_id, row.start))
    expected = find_maximal_repeats([text.encode() for text in texts], 30)
    assert {
        substr: positions for (substr, _, _), positions in groups.items()
    } == expected and len(groups) == len(expected)
    assert all(count == len(positions) for (_, _, count), positions in groups.items())


def test_empty_input(spark, scratch):
    assert run_repeat_removal(Repeats(), spark, [], scratch) == []
