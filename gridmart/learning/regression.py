"""Single-pass linear regression using fixed-size normal equations aggregated in Spark."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmart.learning.solvers import solve_ridge


@dataclass(frozen=True)
class LinearModel:
    """Ridge regression model. The L2 ``penalty`` shrinks the weights towards a prior."""

    features: Sequence[str]
    target: str
    penalty: float

    def sums(self, train_df: DataFrame, *keys: str) -> DataFrame:
        """Aggregate the normal equations per group, or globally without keys. They are additive across groups."""
        terms = [F.col(name).cast("double") for name in (*self.features, self.target)]
        products = [
            F.sum(terms[row] * terms[column]).alias(name)
            for name, (row, column) in self._cells.items()
        ]
        return train_df.groupBy(*keys).agg(*products)

    def fit_pooled(self, sums_df: DataFrame) -> list[float]:
        """Fit one set of weights across all groups, regularized towards 0."""
        totals = sums_df.agg(
            *(F.coalesce(F.sum(name), F.lit(0.0)) for name in self._cells)
        ).first()
        equations = np.array(totals)[self._layout]
        return solve_ridge(equations[:, :-1], equations[:, -1], self.penalty).tolist()

    def fit_each(self, prior: Sequence[float]) -> Column:
        """Fit weights for each row of `sums` output. Groups with little data stay close to the prior."""
        layout = self._layout
        penalty = self.penalty
        prior_weights = np.array(prior)
        n_cells = len(self._cells)

        @F.arrow_udf("array<double>")
        def solve(cells: pa.Array) -> pa.Array:
            equations = cells.flatten().to_numpy().reshape(-1, n_cells)[:, layout]
            return pa.array(
                solve_ridge(
                    equations[..., :-1], equations[..., -1], penalty, prior_weights
                ).tolist()
            )

        return solve(F.array(*self._cells))

    def predict(self, weights: Column) -> Column:
        """Predict the target for each row from an array column of weights."""
        return sum(weights[i] * F.col(name) for i, name in enumerate(self.features))

    @property
    def _cells(self) -> dict[str, tuple[int, int]]:
        """Map column names to positions in the upper triangle of X'X, augmented with X'y as the last column."""
        size = len(self.features)
        return {
            f"sum_{row}_{column}": (row, column)
            for row in range(size)
            for column in range(row, size + 1)
        }

    @property
    def _layout(self) -> np.ndarray:
        """Map each entry of the full augmented matrix to its index in `_cells`."""
        size = len(self.features)
        cells = list(self._cells.values())
        return np.array(
            [
                [cells.index((min(i, j), max(i, j))) for j in range(size + 1)]
                for i in range(size)
            ]
        )
