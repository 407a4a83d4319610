"""Shared classifier utilities: a sparse matrix, the logistic function and the Adam optimiser."""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from starmetrics.llm.arrays import expand_ranges, sizes_to_offsets

SPARSE_ROW_SCHEMA = "features array<int>, values array<float>"


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


class SparseRows(NamedTuple):
    """A CSR sparse matrix: row ``r`` is the slice ``offsets[r]:offsets[r + 1]`` of ``features`` and ``values``."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @classmethod
    def from_entries(
        cls,
        n_rows: int,
        row_indices: np.ndarray,
        features: np.ndarray,
        values: np.ndarray,
    ) -> Self:
        order = np.argsort(row_indices, kind="stable")
        return cls(
            sizes_to_offsets(np.bincount(row_indices, minlength=n_rows)),
            features[order],
            values[order].astype(np.float32),
        )

    @classmethod
    def from_columns(cls, table: pa.Table) -> Self:
        features = table["features"].combine_chunks()
        values = table["values"].combine_chunks()
        return cls(
            sizes_to_offsets(features.value_lengths()),
            features.flatten().to_numpy(),
            values.flatten().to_numpy(),
        )

    def to_columns(self) -> dict[str, pa.Array]:
        offsets = self.offsets.astype(np.int32)
        return {
            name: pa.ListArray.from_arrays(offsets, getattr(self, name))
            for name in ("features", "values")
        }

    def take(self, row_indices: np.ndarray) -> Self:
        starts = self.offsets[row_indices]
        stops = self.offsets[row_indices + 1]
        _, entry_indices = expand_ranges(starts, stops)
        return type(self)(
            sizes_to_offsets(stops - starts),
            self.features[entry_indices],
            self.values[entry_indices],
        )

    def row_sums(self, entry_values: np.ndarray) -> np.ndarray:
        non_empty = np.diff(self.offsets) > 0
        sums = np.zeros(len(non_empty))
        sums[non_empty] = np.add.reduceat(entry_values, self.offsets[:-1][non_empty])
        return sums

    def spread(self, row_values: np.ndarray) -> np.ndarray:
        """Repeat each row's value once per stored entry in that row."""
        return np.repeat(row_values, np.diff(self.offsets))

    def times(self, weights: np.ndarray) -> np.ndarray:
        return self.row_sums(weights[self.features] * self.values)

    def transposed_times(self, row_values: np.ndarray, n_features: int) -> np.ndarray:
        return np.bincount(
            self.features, self.spread(row_values) * self.values, n_features
        )


class Adam:
    """Adam optimiser that updates a single parameter array in place (Kingma and Ba, 2015)."""

    def __init__(self, parameters: np.ndarray) -> None:
        self._parameters = parameters
        self._mean = np.zeros_like(parameters)
        self._square = np.zeros_like(parameters)
        self._steps = 0

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        self._steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.001 * (gradient**2 - self._square)
        scale = np.sqrt(self._square / (1 - 0.999**self._steps)) + 1e-8
        self._parameters -= learning_rate * self._mean / (1 - 0.9**self._steps) / scale
