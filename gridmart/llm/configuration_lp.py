"""Bin packing on a length histogram, using the configuration linear program (Gilmore and Gomory, 1961).

A *configuration* is a multiset of lengths that fit into one bin. The LP chooses how often to use each one to cover
all items with the fewest bins. Its size depends only on the capacity, not on the number of items.
A histogram is an array of counts, indexed by length from 0 to the capacity.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from itertools import chain

import numpy as np

Configuration = tuple[int, ...]

_PRICING_ROUNDS = 24
_UPDATES_PER_PRICING = 40
_ROUNDING_PASSES = 6
# A configuration's usage changes by a factor of e when its total price differs from one bin by this fraction.
_FIRST_TEMPERATURE = 0.01
_LAST_TEMPERATURE = 0.002


def plan_bins(histogram: np.ndarray) -> Counter[Configuration]:
    """Return the number of bins per configuration, such that every item is packed exactly once.

    The fractional solution is rounded down, then up where enough items remain. The residual problem is solved again,
    and any final remainder is packed by best-fit decreasing. The plan with the fewest bins across passes is returned.
    """
    fixed = Counter()
    remaining = histogram.copy()
    plans = []
    for _ in range(_ROUNDING_PASSES):
        usage = solve_relaxation(remaining)
        by_fraction = sorted(
            usage, key=lambda configuration: -(usage[configuration] % 1)
        )
        rounded_up = {
            configuration: 1
            for configuration in by_fraction
            if usage[configuration] % 1 >= 0.3
        }
        for allocation in (usage, rounded_up):
            for configuration, n_bins in allocation.items():
                fixed[configuration] += _fill_bins(
                    remaining, configuration, int(n_bins)
                )
            plans.append(fixed + best_fit_decreasing(remaining))
        if not remaining.any() or plans[-1].total() == volume_lower_bound(histogram):
            break
    return min(plans, key=Counter.total)


def volume_lower_bound(histogram: np.ndarray) -> int:
    """Return a lower bound on the bin count: total length divided by capacity, rounded up."""
    return -(-int(histogram @ np.arange(len(histogram))) // (len(histogram) - 1))


def solve_relaxation(histogram: np.ndarray) -> dict[Configuration, float]:
    """Solve the LP relaxation by multiplicative weights and return each configuration's fractional usage.

    Each length has a dual price, measured in bins, which rises while the length is under-covered and falls while it is
    over-covered. A configuration's usage rises while its total price exceeds one bin. Between rounds of updates,
    column generation adds the highest-value configurations by solving a knapsack problem over the prices.
    """
    if not histogram.any():
        return {}
    capacity = len(histogram) - 1
    present = histogram > 0
    prices = present * np.arange(capacity + 1) / capacity
    usage = dict(best_fit_decreasing(histogram))
    for temperature in np.geomspace(
        _FIRST_TEMPERATURE, _LAST_TEMPERATURE, _PRICING_ROUNDS
    ):
        for configuration in price_configurations(prices):
            usage.setdefault(
                configuration,
                0.01 * histogram[list(configuration)].min() / len(configuration),
            )
        sizes = np.fromiter(map(len, usage), np.intp)
        lengths = np.fromiter(chain(*usage), np.intp)
        offsets = np.cumsum(sizes) - sizes
        weights = initial_weights = np.fromiter(usage.values(), float)
        for _ in range(_UPDATES_PER_PRICING):
            surplus = np.add.reduceat(prices[lengths], offsets) - 1
            weights = initial_weights * np.exp(np.clip(surplus / temperature, -20, 20))
            coverage = np.bincount(lengths, np.repeat(weights, sizes), capacity + 1)
            prices[present] *= (
                histogram[present] / coverage[present].clip(1e-9)
            ) ** temperature
        usage = {
            configuration: weight
            for configuration, weight in zip(usage, weights.tolist())
            if weight > 1e-4
        }
    return usage


def price_configurations(prices: np.ndarray) -> list[Configuration]:
    """Return the highest-value configuration containing each length with a nonzero price, from one knapsack table."""
    capacity = len(prices) - 1
    best_values = np.zeros(capacity + 1)
    contents = [()]
    for size in range(1, capacity + 1):
        # Break ties in favour of the longest item.
        candidates = (prices[size:0:-1] + best_values[:size]).round(12)
        residual = int(candidates.argmax())
        best_values[size] = candidates[residual]
        contents.append(
            (size - residual, *contents[residual])
            if prices[size - residual]
            else contents[residual]
        )
    lengths = np.flatnonzero(prices).tolist()
    return [
        tuple(sorted((length, *contents[capacity - length]), reverse=True))
        for length in lengths
    ]


def best_fit_decreasing(histogram: np.ndarray) -> Counter[Configuration]:
    """Pack items longest first, each into the fullest bin that fits it. Identical bins are filled as a batch."""
    capacity = len(histogram) - 1
    bins = [(capacity, (), int(histogram.sum()))]
    for length in np.flatnonzero(histogram)[::-1].tolist():
        n_items = int(histogram[length])
        while n_items:
            free_space, contents, count = bins.pop(bisect_left(bins, (length,)))
            items_per_bin = min(free_space // length, n_items)
            n_filled = min(count, n_items // items_per_bin)
            n_items -= n_filled * items_per_bin
            insort(
                bins,
                (
                    free_space - items_per_bin * length,
                    contents + (length,) * items_per_bin,
                    n_filled,
                ),
            )
            if n_filled < count:
                insort(bins, (free_space, contents, count - n_filled))
    plan = Counter()
    for _, contents, count in bins:
        plan[contents] += count if contents else 0
    return +plan


def _fill_bins(remaining: np.ndarray, configuration: Configuration, n_bins: int) -> int:
    """Fill up to ``n_bins`` bins, deducting their items from ``remaining`` in place, and return the number filled."""
    if n_bins:
        item_counts = Counter(configuration)
        n_bins = min(
            n_bins,
            *(int(remaining[length]) // count for length, count in item_counts.items()),
        )
        for length, count in item_counts.items():
            remaining[length] -= n_bins * count
    return n_bins
