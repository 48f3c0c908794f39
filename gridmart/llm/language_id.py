"""Word-level language identification with a linear-chain conditional random field.

A word's features are its character n-grams, prefixes, suffixes and lexicon entry. Learned transitions model
dependencies between adjacent words, and forward-backward infers each word's language given the whole text.

Labels are document-level, so training concatenates passages from different documents into code-switched text.
Training uses a bounded sample; inference runs in a single pass without a shuffle. Words are split on whitespace and
stripped of non-letter characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmart.llm import batches
from gridmart.llm.chain_crf import forward_backward
from gridmart.llm.documents import is_sample_candidate
from gridmart.llm.optimize import minimize
from gridmart.operators.frames import join_lookup

UNDETERMINED = "und"

_FEATURE_BITS = 17
_AFFIX_LENGTHS = 4
_MIN_LEXICON_COUNT = 3
_TRAINING_CHAIN_WORDS = 50
_SPACE = ord(" ")
_RESULT_SCHEMA = "doc_id long, lang_pred string, score double, spans array<struct<lang string, first_word long, n_words long>>"


class Lexicon(NamedTuple):
    """Sorted hashes of frequent words, and the most common language for each word."""

    words: np.ndarray
    languages: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """CRF weights per hashed feature and language, and transition scores between the languages of adjacent words."""

    languages: list[str]
    lexicon: Lexicon
    weights: np.ndarray
    transitions: np.ndarray


def fit_language_model(
    docs: DataFrame,
    passages_per_language: int = 1000,
    max_passages: int = 20_000,
    passage_chars: int = 160,
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, deduplicating texts and ignoring rows with no language or no letters.

    One passage of ``passage_chars`` characters is taken from each sampled text at a pseudorandom offset, up to
    ``passages_per_language`` per language and ``max_passages`` in total. If there are no valid rows, the model has
    no languages and labels every text as undetermined.
    """
    text_hash = F.xxhash64("text")
    with_counts = join_lookup(
        docs.select("lang", "text"), docs.groupBy("lang").count(), ["lang"], "inner"
    )
    candidates = with_counts.filter(
        is_sample_candidate(text_hash, passages_per_language, F.col("count"))
        & F.col("text").rlike(r"\p{L}")
    )
    start = (
        F.pmod(
            text_hash, F.greatest(F.length("text") - passage_chars + 1, F.lit(1))
        ).cast("int")
        + 1
    )
    passages = candidates.select(
        "lang",
        text_hash.alias("draw"),
        F.substring("text", start, passage_chars).alias("text"),
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    stratified = (
        passages.distinct()
        .withColumn("turn", rank)
        .filter(F.col("turn") <= passages_per_language)
    )
    sample = stratified.orderBy("turn", "draw", "lang").limit(max_passages).toArrow()
    sample = sample.take(np.random.default_rng(0).permutation(len(sample)))
    return _fit(sample["text"].combine_chunks(), sample["lang"].to_pylist())


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each row's language from its full text alone, returning ``doc_id, lang_pred, score, spans``.

    ``score`` is the expected fraction of words in ``lang_pred``; ties between languages are broken alphabetically.
    ``spans`` are runs of words in the same language, indexed over the words that contain a letter. Texts that are null
    or have no letters are labelled ``und`` with score 0.
    """

    def predict_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches.slice_batches(
            record_batches, "text", 8 * batches.SLICE_BYTES
        ):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], **_predict_batch(batch["text"], model)}
            )

    text = F.col("text") if model.languages else F.lit("")
    return docs.select(F.col("doc_id").cast("long"), text.alias("text")).mapInArrow(
        predict_partition, _RESULT_SCHEMA
    )


def _predict_batch(texts: pa.Array, model: LanguageModel) -> dict[str, pa.Array]:
    vocab = _WordVocabulary(texts)
    scores = _score_words(model.weights, *vocab.features(model.lexicon), vocab.spaces)
    marginals = forward_backward(
        scores[vocab.codes], vocab.offsets, model.transitions
    ).marginals
    lang_names = pa.array([*model.languages, UNDETERMINED])
    n_words = np.diff(vocab.offsets)
    lang_shares = (
        batches.reduce_lists(np.add, marginals, vocab.offsets)
        / np.maximum(n_words, 1)[:, None]
    )

    labels = marginals.argmax(axis=1)
    doc_idx = batches.offsets_to_parent_indices(vocab.offsets)
    starts = np.flatnonzero(
        batches.mark_run_starts(labels) | batches.mark_run_starts(doc_idx)
    )
    spans = pa.StructArray.from_arrays(
        [
            lang_names.take(labels[starts]),
            starts - vocab.offsets[doc_idx[starts]],
            np.diff(starts, append=len(labels)),
        ],
        ["lang", "first_word", "n_words"],
    )
    return {
        "lang_pred": lang_names.take(
            np.where(n_words > 0, lang_shares.argmax(axis=1), len(model.languages))
        ),
        "score": pa.array(lang_shares.max(axis=1).clip(0, 1)),
        "spans": pa.ListArray.from_arrays(
            np.searchsorted(starts, vocab.offsets), spans
        ),
    }


def _fit(passages: pa.Array, passage_langs: list[str]) -> LanguageModel:
    languages = sorted(set(passage_langs))
    n_labels = max(len(languages), 1)
    vocab = _WordVocabulary(passages)
    labels = np.array([languages.index(lang) for lang in passage_langs], np.intp)[
        batches.offsets_to_parent_indices(vocab.offsets)
    ]
    chain_offsets = np.append(
        np.arange(0, len(labels), _TRAINING_CHAIN_WORDS), len(labels)
    )
    one_hot = np.eye(n_labels)[labels]
    transition_targets = np.flatnonzero(np.arange(len(labels)) % _TRAINING_CHAIN_WORDS)
    observed_transitions = (
        one_hot[transition_targets - 1].T @ one_hot[transition_targets]
    )

    word_hashes, word_ids = np.unique(vocab.hashes()[vocab.codes], return_inverse=True)
    counts = _sum_by(word_ids, one_hot, len(word_hashes))
    is_frequent = counts.sum(axis=1) >= _MIN_LEXICON_COUNT
    lexicon = Lexicon(word_hashes[is_frequent], counts[is_frequent].argmax(axis=1))

    # Fit weights only for observed features. The parameter matrix has their rows first, then the transition rows.
    char_features, word_features = vocab.features(lexicon)
    active_ids = np.union1d(char_features, word_features)
    char_features, word_features = np.searchsorted(
        active_ids, char_features
    ), np.searchsorted(active_ids, word_features)
    char_to_word = batches.offsets_to_parent_indices(vocab.spaces)

    def loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, transitions = np.split(params.reshape(-1, n_labels), [len(active_ids)])
        scores = _score_words(weights, char_features, word_features, vocab.spaces)[
            vocab.codes
        ]
        posterior = forward_backward(scores, chain_offsets, transitions)
        word_errors = _sum_by(
            vocab.codes, posterior.marginals - one_hot, len(vocab.spaces) - 1
        )
        groups = (
            (char_features, word_errors[char_to_word]),
            (word_features, word_errors),
        )
        gradient = sum(
            _sum_by(features, errors, len(active_ids))
            for group, errors in groups
            for features in group
        )
        nll = (
            posterior.log_partition
            - (scores * one_hot).sum()
            - (transitions * observed_transitions).sum()
        )
        return (
            nll,
            np.concatenate(
                [gradient, posterior.transition_counts - observed_transitions]
            ).ravel(),
        )

    fitted = minimize(
        loss, np.zeros((len(active_ids) + n_labels) * n_labels), 1.0, 40
    ).reshape(-1, n_labels)
    weight_table = np.zeros((2**_FEATURE_BITS, n_labels), np.float32)
    weight_table[active_ids] = fitted[: len(active_ids)]
    return LanguageModel(languages, lexicon, weight_table, fitted[len(active_ids) :])


def _score_words(
    weights: np.ndarray,
    char_features: np.ndarray,
    word_features: np.ndarray,
    offsets: np.ndarray,
) -> np.ndarray:
    char_scores, word_scores = (
        sum(weights.take(features, axis=0) for features in group)
        for group in (char_features, word_features)
    )
    return word_scores + batches.reduce_lists(np.add, char_scores, offsets)


def _sum_by(groups: np.ndarray, rows: np.ndarray, n_groups: int) -> np.ndarray:
    return np.column_stack([np.bincount(groups, column, n_groups) for column in rows.T])


class _WordVocabulary:
    """Dictionary-encoded words for a batch of texts. Each distinct word is stored and featurised only once.

    ``codes`` and ``offsets`` list each text's words, skipping those without letters. ``letters`` holds the lowercase
    code points of the distinct words, and ``spaces`` the positions of the delimiters before, between and after them.
    """

    def __init__(self, texts: pa.Array):
        words = batches.split_words(texts)
        space_prefixed = pc.utf8_replace_slice(
            pc.utf8_lower(words.vocabulary), 0, 0, " "
        )
        joined = (
            batches.flatten_bytes(space_prefixed)[0].tobytes().decode(errors="replace")
            + " "
        )
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        self.letters = code_points[
            np.strings.isalpha(code_points.view("<U1")) | (code_points == _SPACE)
        ].astype(np.uint64)
        self.spaces = np.flatnonzero(self.letters == _SPACE)
        has_letter = (np.diff(self.spaces) > 1)[words.codes]
        self.codes = words.codes[has_letter]
        self.offsets = batches.lengths_to_offsets(has_letter)[words.offsets]

    def hashes(self) -> np.ndarray:
        """Return a hash of each distinct word's letters."""
        positions = batches.concat_ranges(
            np.zeros(len(self.spaces) - 1, np.int64), np.diff(self.spaces)
        ).astype(np.uint64)
        char_hashes = batches.extend_hash(
            batches.extend_hash(positions, self.letters[:-1]), positions
        )
        return batches.reduce_lists(np.add, char_hashes, self.spaces)

    def features(self, lexicon: Lexicon) -> tuple[np.ndarray, np.ndarray]:
        """Return hashed features, one type per row: n-grams per character, and affixes and lexicon entry per word."""
        next_chars = self.letters[1:]
        unigrams = batches.extend_hash(np.ones_like(next_chars), next_chars)
        bigrams = batches.extend_hash(unigrams, self.letters[:-1])
        trigrams = batches.extend_hash(
            bigrams, np.roll(next_chars, -1) * (next_chars != _SPACE)
        )

        starts, ends, word_features = self.spaces[:-1], self.spaces[1:], []
        for seed, (boundary, direction) in enumerate(
            [(starts, 1), (ends, -1)], start=2
        ):
            affix = np.full(len(boundary), seed, np.uint64)
            for length in range(1, _AFFIX_LENGTHS + 1):
                affix = batches.extend_hash(
                    affix,
                    self.letters[np.clip(boundary + direction * length, starts, ends)],
                )
                word_features.append(affix)

        hashes = self.hashes()
        lexicon_idx = np.searchsorted(lexicon.words, hashes)
        in_lexicon = np.append(lexicon.words, np.uint64(0))[lexicon_idx] == hashes
        language = (
            np.append(lexicon.languages + 1, 0)[lexicon_idx] * in_lexicon
        ).astype(np.uint64)
        word_features += [
            hashes * in_lexicon,
            batches.extend_hash(np.full(len(hashes), 4, np.uint64), language),
        ]
        shift = np.uint64(64 - _FEATURE_BITS)
        return tuple(
            (np.stack(group) >> shift).view(np.int64)
            for group in ([unigrams, bigrams, trigrams], word_features)
        )
