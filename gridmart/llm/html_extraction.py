"""Main text extraction from web pages, using a graphical model over their DOM trees.

Each node has a binary content label. Unary potentials depend on the node's kind, text, links and surrounding markup;
parent-child potentials penalise label changes. Sum-product computes each text block's content probability given the
whole page, so a short line in an article is kept while a long advert in a boilerplate container is dropped.

Weights are fitted on a bounded sample of labelled pages. A prior that describes web pages in general determines the
weights for which the sample has no evidence. Extraction runs in a single pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import suppress
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from gridmart.llm import batches
from gridmart.llm.documents import is_sample_candidate
from gridmart.llm.html_tree import KINDS, Forest, parse
from gridmart.llm.optimize import minimize
from gridmart.llm.tree_crf import TreePosterior, sum_product

BLOCK_SEPARATOR = "\n\n"

_LENGTH_EDGES = (15, 40, 100, 250)
_LINK_SHARE_EDGES = (0.1, 0.4, 0.8)
_UNMARKED, _IN_FURNITURE, _IN_LANDMARK, _BESIDE_LANDMARK = range(4)

# Prior log odds of being content, per categorical feature value. Each node takes one value per feature.
_PRIOR = {
    "markup": (0, -10, 10, -8),
    "kind": (0,) * len(KINDS),
    "kind_of_holder": (0,) * len(KINDS),
    "length": (0, -0.7, -0.3, 0.3, 1, 2),
    "link_share": (0, 0.3, 0, -1.5, -3),
    "ends_sentence": (0, -0.3, 0.7),
    "is_in_story": (0, -2.5, 1),
}
# Prior log odds of entering content (element, text block), then of leaving it (element, text block).
_EDGE_PRIOR = (-1, -6, -3, -6)


def fit_content_model(
    labelled: DataFrame, max_pages: int = 400, max_page_bytes: int = 250_000
) -> np.ndarray:
    """Fit the model weights on ``html`` and its ``main_text``, whose blocks are separated by blank lines.

    The sample has at most ``max_pages`` distinct pages, none larger than ``max_page_bytes``. It is augmented with a
    copy of each page with markup hints masked, so the model generalises to pages without them. Rows with a null are
    ignored. If the sample is empty, the prior is returned.
    """
    valid_pages = (
        labelled.select("html", "main_text")
        .dropna()
        .filter(F.octet_length("html") <= max_page_bytes)
    )
    return _fit(sample_pages(valid_pages, max_pages).collect())


def extract_main_text(pages: DataFrame, weights: np.ndarray) -> DataFrame:
    """Extract the main text from each row's full ``html``, returning ``page_id, url, text, confidence``.

    ``text`` contains the blocks with content probability of at least 0.5, in document order, with character references
    decoded and whitespace collapsed. ``confidence`` is the expected fraction of correctly classified characters. Null
    pages and pages without content give an empty string. Rows are processed independently, regardless of their ids.
    """

    def extract_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches.slice_batches(record_batches, "html"):
            forest = parse(batch["html"].to_pylist())
            probs = _infer_posterior(
                forest, _extract_features(forest), weights
            ).marginals
            lengths = _text_lengths(forest)
            page_idx = _page_indices(forest)
            error = np.bincount(
                page_idx, lengths * np.minimum(probs, 1 - probs)
            ) / np.bincount(page_idx, lengths).clip(1)
            batch = batch.drop_columns(["html"]).append_column(
                "text", pa.array(_join_blocks(forest, probs >= 0.5))
            )
            yield batch.append_column("confidence", pa.array(1 - error))

    schema = f"{pages.select('page_id', 'url').schema.toDDL()}, text string, confidence double"
    return pages.select("page_id", "url", "html").mapInArrow(extract_partition, schema)


def label_by_landmarks(pages: DataFrame) -> DataFrame:
    """Return ``html, main_text`` for pages with content landmarks such as ``<article>`` or ``<main>``.

    These serve as weak labels when no hand-labelled pages are available.
    """

    def label_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches.slice_batches(record_batches, "html"):
            forest = parse(batch["html"].to_pylist())
            yield batch.append_column(
                "main_text",
                pa.array(_join_blocks(forest, _markup_feature(forest) == _IN_LANDMARK)),
            )

    return (
        pages.select("html")
        .mapInArrow(label_partition, "html string, main_text string")
        .filter("main_text != ''")
    )


def sample_pages(pages: DataFrame, max_pages: int) -> DataFrame:
    """Sample at most ``max_pages`` distinct rows by the hash of their ``html``."""
    html_hash = F.xxhash64("html")
    return (
        pages.filter(is_sample_candidate(html_hash, max_pages, F.lit(pages.count())))
        .distinct()
        .orderBy(html_hash)
        .limit(max_pages)
    )


def _fit(sample: list[Row]) -> np.ndarray:
    forest = parse(page.html for page in sample * 2)
    features = _extract_features(forest)
    features[0, len(forest.texts) // 2 :] = _UNMARKED

    labels = _label_nodes(
        forest, _match_content_blocks(forest, [page.main_text for page in sample * 2])
    )
    parent_labels = np.append(labels, False)[forest.parent]
    is_text = (forest.kind == 0).astype(int)

    def count_features(
        content: np.ndarray, entering: np.ndarray, leaving: np.ndarray
    ) -> np.ndarray:
        node_counts = sum(
            np.bincount(values, content, sum(map(len, _PRIOR.values())))
            for values in features
        )
        return np.concatenate(
            [
                node_counts,
                np.bincount(is_text, entering, 2),
                np.bincount(is_text, leaving, 2),
            ]
        )

    observed = count_features(labels, labels & ~parent_labels, ~labels & parent_labels)

    def loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        *expected, log_partition = _infer_posterior(forest, features, weights)
        return log_partition - weights @ observed, count_features(*expected) - observed

    # Pages from the same site are highly correlated, so the prior's strength grows with the sample size.
    return minimize(
        loss,
        np.concatenate([*_PRIOR.values(), _EDGE_PRIOR], dtype=float),
        1 + len(sample) / 20,
        60,
    )


def _infer_posterior(
    forest: Forest, features: np.ndarray, weights: np.ndarray
) -> TreePosterior:
    enter_scores, leave_scores = weights[-4:].reshape(2, 2)[
        :, (forest.kind == 0).astype(int)
    ]
    return sum_product(
        forest.parent,
        forest.depth,
        weights[features].sum(axis=0),
        enter_scores,
        leave_scores,
    )


def _extract_features(forest: Forest) -> np.ndarray:
    """Return the weight index for each feature and node. Text features take the value 0 on non-text nodes."""
    lengths = _text_lengths(forest)
    is_text = forest.kind == 0
    ends_sentence = np.array(
        [text.endswith((".", "!", "?", "。")) for text in forest.texts], int
    )
    in_article = _in_article_body(forest)
    values = {
        "markup": _markup_feature(forest),
        "kind": forest.kind,
        "kind_of_holder": is_text * forest.kind[forest.parent],
        "length": is_text * (1 + np.searchsorted(_LENGTH_EDGES, lengths)),
        "link_share": is_text
        * (1 + np.searchsorted(_LINK_SHARE_EDGES, forest.link_chars / lengths.clip(1))),
        "ends_sentence": is_text * (1 + ends_sentence),
        "is_in_story": is_text
        * (_sum_over_page(forest, in_article) > 0)
        * (1 + in_article),
    }
    offsets = batches.lengths_to_offsets([len(prior) for prior in _PRIOR.values()])
    return np.stack([values[name] + offset for name, offset in zip(_PRIOR, offsets)])


def _markup_feature(forest: Forest) -> np.ndarray:
    """Classify each node by its position relative to elements marked as boilerplate or main content."""
    in_boilerplate = _in_boilerplate(forest)
    landmarks = (forest.mark > 0) & ~in_boilerplate
    titles = _is_kind(forest, "title") & ~in_boilerplate
    # Prefer an article over its enclosing main column, and a landmark with a title over adjacent teasers.
    for is_preferred in (
        _is_kind(forest, "article"),
        _sum_over_subtree(forest, titles) > 0,
    ):
        landmarks &= is_preferred | (
            _sum_over_page(forest, landmarks & is_preferred) == 0
        )
    has_landmark = _sum_over_page(forest, landmarks) > 0
    in_landmark = _in_selected_subtree(
        forest, landmarks | has_landmark & titles & _in_article_body(forest)
    )
    return np.select(
        [in_boilerplate, in_landmark, has_landmark],
        [_IN_FURNITURE, _IN_LANDMARK, _BESIDE_LANDMARK],
    )


def _in_boilerplate(forest: Forest) -> np.ndarray:
    """Flag nodes in boilerplate, ignoring hints such as ``class="with-sidebar"`` on wrappers of the whole article."""
    prose_chars = _text_lengths(forest) - forest.link_chars
    has_article = (_sum_over_subtree(forest, _is_kind(forest, "title")) > 0) & (
        2 * _sum_over_subtree(forest, prose_chars) > _sum_over_page(forest, prose_chars)
    )
    is_wrapper = (_sum_over_subtree(forest, _is_kind(forest, "main")) > 0) | _is_kind(
        forest, "page"
    )
    is_wrapper |= has_article & (
        _sum_over_subtree(forest, _is_kind(forest, "paragraph")) > 1
    )
    return _in_selected_subtree(forest, (forest.mark < 0) & ~is_wrapper)


def _in_article_body(forest: Forest) -> np.ndarray:
    """Flag nodes in an article body: an innermost element with a title and over 20% of the page's other prose.

    If there is none, fall back to the innermost element with multiple blocks and over half of the prose.
    """
    is_eligible = ~_in_boilerplate(forest)
    is_title = _is_kind(forest, "title")
    prose_chars = (
        (_text_lengths(forest) - forest.link_chars)
        * is_eligible
        * ~_in_selected_subtree(forest, is_title)
    )
    share = _sum_over_subtree(forest, prose_chars) / _sum_over_page(
        forest, prose_chars
    ).clip(1)
    titled = (share > 0.2) & (_sum_over_subtree(forest, is_title & is_eligible) > 0)
    candidates = titled | (_sum_over_page(forest, titled) == 0) & (share > 0.5) & (
        _sum_over_subtree(forest, prose_chars > 0) > 1
    )
    return _in_selected_subtree(
        forest, candidates & (_sum_over_subtree(forest, candidates) == 1)
    )


def _match_content_blocks(forest: Forest, main_texts: list[str]) -> np.ndarray:
    """Flag the leaves that make up each page's main text. Match in order, since boilerplate may repeat a block."""
    matched = np.zeros(len(forest.texts), bool)
    for root, main_text in zip(np.flatnonzero(forest.parent < 0), main_texts):
        position = root
        for block in filter(None, main_text.split(BLOCK_SEPARATOR)):
            with suppress(ValueError):
                position = forest.texts.index(block, position + 1, forest.end[root])
                matched[position] = True
    return matched


def _label_nodes(forest: Forest, is_content_block: np.ndarray) -> np.ndarray:
    """Label the given blocks and their ancestors as content, up to their lowest common ancestor element."""
    block_counts = _sum_over_subtree(forest, is_content_block)
    is_common_ancestor = (block_counts == _sum_over_page(forest, is_content_block)) & (
        forest.kind != 0
    )
    return (block_counts > 0) & (_sum_over_subtree(forest, is_common_ancestor) <= 1)


def _join_blocks(forest: Forest, selected: np.ndarray) -> list[str]:
    blocks = np.flatnonzero(selected & (forest.kind == 0))
    page_offsets = np.searchsorted(blocks, np.flatnonzero(forest.parent < 0)).tolist()
    texts = [forest.texts[block] for block in blocks.tolist()]
    return [
        BLOCK_SEPARATOR.join(texts[start:end])
        for start, end in pairwise([*page_offsets, len(texts)])
    ]


def _is_kind(forest: Forest, kind: str) -> np.ndarray:
    return forest.kind == list(KINDS).index(kind)


def _text_lengths(forest: Forest) -> np.ndarray:
    return np.fromiter(map(len, forest.texts), np.int64)


def _page_indices(forest: Forest) -> np.ndarray:
    return np.cumsum(forest.parent < 0) - 1


def _sum_over_subtree(forest: Forest, values: np.ndarray) -> np.ndarray:
    """Sum ``values`` over each node's subtree."""
    prefix_sums = batches.lengths_to_offsets(values)
    return prefix_sums[forest.end] - prefix_sums[:-1]


def _sum_over_page(forest: Forest, values: np.ndarray) -> np.ndarray:
    """Sum ``values`` over each node's page."""
    page_idx = _page_indices(forest)
    return np.bincount(page_idx, values)[page_idx]


def _in_selected_subtree(forest: Forest, selected: np.ndarray) -> np.ndarray:
    """Flag the selected nodes and their descendants."""
    return (
        np.cumsum(
            selected
            - np.bincount(forest.end[selected], minlength=len(selected) + 1)[:-1]
        )
        > 0
    )
