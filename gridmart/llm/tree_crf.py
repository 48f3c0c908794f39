"""Sum-product message passing on a forest of binary (on/off) nodes."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from gridmart.llm.batches import mark_run_starts
from gridmart.llm.boosting import sigmoid


class TreePosterior(NamedTuple):
    """Per-node P(on), P(on, parent off) and P(off, parent on), plus the log partition function."""

    marginals: np.ndarray
    entering: np.ndarray
    leaving: np.ndarray
    log_partition: float


def sum_product(
    parent: np.ndarray,
    depth: np.ndarray,
    unary_score: np.ndarray,
    enter_score: np.ndarray,
    leave_score: np.ndarray,
) -> TreePosterior:
    """Compute exact marginals, vectorizing message passing over the nodes at each depth across all trees.

    A node contributes ``unary_score`` when it is on. The edge to its parent contributes ``enter_score`` when only the
    node is on, and ``leave_score`` when only the parent is on. Roots have the virtual parent -1, which is always off.
    """
    order = np.argsort(depth, kind="stable")
    levels = np.split(order, np.flatnonzero(mark_run_starts(depth[order]))[1:])

    # Upward pass: each node's log odds given only its subtree. The extra last entry is the roots' virtual parent.
    logits = np.append(unary_score, 0.0)
    log_partition = 0.0
    for nodes in reversed(levels):
        msg_off = np.logaddexp(0, logits[nodes] + enter_score[nodes])
        msg_on = np.logaddexp(leave_score[nodes], logits[nodes])
        np.add.at(logits, parent[nodes], msg_on - msg_off)
        log_partition += msg_off.sum()

    # Downward pass: conditioned on its parent, a node depends only on its subtree.
    p_on_given_off = sigmoid(logits[:-1] + enter_score)
    p_on_given_on = sigmoid(logits[:-1] - leave_score)
    p_on = np.zeros(len(logits))
    for nodes in levels:
        p_parent_on = p_on[parent[nodes]]
        p_on[nodes] = (
            p_parent_on * p_on_given_on[nodes]
            + (1 - p_parent_on) * p_on_given_off[nodes]
        )
    return TreePosterior(
        p_on[:-1],
        (1 - p_on[parent]) * p_on_given_off,
        p_on[parent] * (1 - p_on_given_on),
        float(log_partition),
    )
