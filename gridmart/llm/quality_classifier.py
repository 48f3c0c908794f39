"""Document quality classifier using gradient-boosted trees over document-level text statistics.

The model is trained on a bounded sample of labeled documents. Scoring is a single pass with no shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmart.llm import batches
from gridmart.llm.boosting import Forest, fit_forest
from gridmart.llm.documents import get_consistent_labels, is_sample_candidate

# ASCII character classes whose relative frequencies are used as features. All other characters form one extra class.
_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t\r\v\f",
    "\n",
    ".",
    ",;:",
    "!?",
    "\"'()-",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
_N_FEATURES = len(_CHARACTER_CLASSES) + 11


def fit_classifier(
    docs: DataFrame, labels: DataFrame, max_rows: int = 50_000
) -> Forest:
    """Train a model to predict ``labels.quality`` from at most ``max_rows`` documents, sampled by id hash.

    Null, conflicting and unmatched labels are ignored, and duplicate rows count once. If there are no usable labels,
    every text scores 0.5.
    """
    id_hash = F.xxhash64("doc_id")
    labels = get_consistent_labels(labels)
    sample = (
        labels.filter(is_sample_candidate(id_hash, max_rows, F.lit(labels.count())))
        .orderBy(id_hash)
        .limit(max_rows)
    )
    labeled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    labeled = labeled.select(
        F.xxhash64("doc_id", "text").alias("draw"),
        F.col("quality").cast("double"),
        "text",
    )
    featurized = labeled.mapInArrow(
        _extract_features, "draw long, quality double, statistics array<double>"
    )
    table = (
        featurized.dropDuplicates(["draw"]).orderBy("draw").limit(max_rows).toArrow()
    )
    features = (
        pc.list_flatten(table["statistics"]).to_numpy().reshape(len(table), _N_FEATURES)
    )
    return fit_forest(features, table["quality"].to_numpy())


def quality_score(model: Forest, text: Column) -> Column:
    """Predict the probability that a text is high quality. Scoring is deterministic and treats null as empty text."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        slices = batches.slice_batches([pa.record_batch({"text": texts})], "text")
        return pa.array(
            np.concatenate(
                [
                    [],
                    *(
                        model.probabilities(statistics(batch["text"]))
                        for batch in slices
                    ),
                ]
            )
        )

    return score(text)


def drop_low_quality_documents(
    docs: DataFrame, model: Forest, min_score: float = 0.5
) -> DataFrame:
    """Return the rows that score at least ``min_score``, preserving all columns."""
    return docs.filter(quality_score(model, F.col("text")) >= min_score)


def statistics(texts: pa.Array) -> np.ndarray:
    """Compute one feature row per text: character class ratios, text size, word lengths and word repetition."""
    byte_to_class = np.full(256, len(_CHARACTER_CLASSES), np.uint8)
    for class_id, characters in enumerate(_CHARACTER_CLASSES):
        byte_to_class[list(characters.encode())] = class_id
    # Put UTF-8 continuation bytes in a separate class that is excluded from the counts.
    byte_to_class[0x80:0xC0] = len(_CHARACTER_CLASSES) + 1
    n_classes = len(_CHARACTER_CLASSES) + 2
    data, offsets = batches.flatten_bytes(texts)
    flat_indices = (
        batches.offsets_to_parent_indices(offsets) * n_classes + byte_to_class[data]
    )
    class_counts = np.bincount(flat_indices, minlength=len(texts) * n_classes).reshape(
        -1, n_classes
    )[:, :-1]
    n_characters = class_counts.sum(axis=1)

    words = batches.split_words(texts)
    n_words = np.diff(words.offsets)
    hashes = words.hashes()
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    _, unigram_counts, unigram_offsets = batches.count_distinct(
        words.codes, words.offsets
    )
    _, trigram_counts, trigram_offsets = batches.count_distinct(
        *batches.hash_shingles(hashes, words.offsets, 3)
    )
    repeats_previous = ~batches.mark_run_starts(words.codes)
    repeats_previous[words.offsets[:-1][n_words > 0]] = False

    def reduce_per_word(
        values: np.ndarray,
        list_offsets: np.ndarray = words.offsets,
        ufunc: np.ufunc = np.add,
    ) -> np.ndarray:
        return batches.reduce_lists(ufunc, values, list_offsets) / np.maximum(
            n_words, 1
        )

    return np.column_stack(
        [
            class_counts / np.maximum(n_characters, 1)[:, None],
            n_characters,
            n_words,
            reduce_per_word(word_lengths),
            reduce_per_word(word_lengths <= 3),
            reduce_per_word(word_lengths >= 12),
            reduce_per_word(repeats_previous),
            reduce_per_word(unigram_counts - 1, unigram_offsets),
            reduce_per_word(unigram_counts == 1, unigram_offsets),
            reduce_per_word(unigram_counts, unigram_offsets, np.maximum),
            reduce_per_word(trigram_counts - 1, trigram_offsets),
        ]
    )


def _extract_features(
    labeled_batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches.slice_batches(labeled_batches, "text"):
        features = pa.ListArray.from_arrays(
            np.arange(len(batch) + 1) * _N_FEATURES, statistics(batch["text"]).ravel()
        )
        yield batch.drop_columns(["text"]).append_column("statistics", features)
