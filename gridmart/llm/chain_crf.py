"""Batched forward-backward inference for linear-chain CRFs."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from gridmart.llm.batches import lengths_to_offsets, offsets_to_parent_indices


class ChainPosterior(NamedTuple):
    """Per-position label marginals, expected transition counts and the log partition function."""

    marginals: np.ndarray
    transition_counts: np.ndarray
    log_partition: float


def forward_backward(
    scores: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> ChainPosterior:
    """Run exact inference on flattened chains, given emission ``scores`` and the ``transitions`` score matrix.

    Positions are packed in time-major order, longest chains first, so each time step is a single matrix product
    across all chains. Messages are rescaled at every step to prevent underflow at any chain length.
    """
    lengths = np.diff(offsets)
    chain_ids = offsets_to_parent_indices(offsets)
    positions = np.arange(len(scores)) - offsets[chain_ids]
    step_offsets = lengths_to_offsets(np.bincount(positions))
    packed_idx = (
        step_offsets[positions]
        + np.argsort(np.argsort(-lengths, kind="stable"))[chain_ids]
    )
    step_offsets = step_offsets.tolist()
    steps = [
        (slice(prev_start, prev_start + end - start), slice(start, end))
        for prev_start, start, end in zip(
            step_offsets, step_offsets[1:], step_offsets[2:]
        )
    ]

    max_scores = scores.max(axis=1, keepdims=True)
    emissions = np.empty(scores.shape)
    exp_transitions = np.exp(transitions)
    emissions[packed_idx] = np.exp(scores - max_scores)
    ones = np.ones((len(exp_transitions), 1))

    forward = emissions.copy()
    scales = emissions @ ones
    forward /= scales
    for prev, curr in steps:
        message = (forward[prev] @ exp_transitions) * emissions[curr]
        np.divide(
            message, np.matmul(message, ones, out=scales[curr]), out=forward[curr]
        )

    backward = np.ones(scores.shape)
    emissions /= scales
    for prev, curr in reversed(steps):
        np.matmul(
            emissions[curr] * backward[curr], exp_transitions.T, out=backward[prev]
        )

    targets = np.flatnonzero(positions)
    counts = exp_transitions * (
        forward[packed_idx[targets - 1]].T @ (emissions * backward)[packed_idx[targets]]
    )
    return ChainPosterior(
        (forward * backward)[packed_idx],
        counts,
        float(np.log(scales).sum() + max_scores.sum()),
    )
