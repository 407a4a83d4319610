"""A second-order factorisation machine for binary classification (Rendle, "Factorization Machines", 2010)."""

from typing import NamedTuple, Self

import numpy as np

from starmetrics.llm.learning import Adam, SparseRows, sigmoid

_STEPS, _BATCH_ROWS, _RATE = 300, 96, 0.03


class FactorisationMachine(NamedTuple):
    """A factorisation machine where features i and j have interaction weight ``factors[:, i] @ factors[:, j]``."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        labels: np.ndarray,
        n_features: int,
        rank: int,
        penalty: float = 1e-3,
    ) -> Self:
        """Fit by minimising L2-regularised logistic loss. With no training examples, every logit is 0."""
        rng = np.random.default_rng(0)
        if not len(labels):
            return cls(np.zeros(1), np.zeros(n_features), np.zeros((rank, n_features)))
        prior_odds = (labels.sum() + 1) / (len(labels) - labels.sum() + 1)
        model = cls(
            np.log([prior_odds]),
            np.zeros(n_features),
            rng.normal(0, 0.01, (rank, n_features)),
        )
        optimisers = [Adam(parameters) for parameters in model]
        for step in range(_STEPS):
            batch = rng.integers(len(labels), size=_BATCH_ROWS)
            for optimiser, gradient in zip(
                optimisers, model.gradients(rows.take(batch), labels[batch], penalty)
            ):
                optimiser.step(gradient, _RATE * (1 - step / _STEPS))
        return model

    def logits(self, rows: SparseRows) -> np.ndarray:
        """Compute logits in O(nnz) time, using the identity: pairwise sum = (squared sum - sum of squares) / 2."""
        logits = self.bias + rows.times(self.weights)
        for factor in self.factors:
            terms = factor[rows.features] * rows.values
            logits += (rows.row_sums(terms) ** 2 - rows.row_sums(terms**2)) / 2
        return logits

    def gradients(self, rows: SparseRows, labels: np.ndarray, penalty: float) -> Self:
        """Return the gradients of the regularised mean loss, in the same structure as the model parameters."""
        n_features = len(self.weights)
        errors = (sigmoid(self.logits(rows)) - labels) / len(labels)
        square_terms = rows._replace(values=rows.values**2).transposed_times(
            errors, n_features
        )
        sum_terms = np.stack(
            [
                rows.transposed_times(errors * rows.times(factor), n_features)
                for factor in self.factors
            ]
        )
        weight_gradient = (
            rows.transposed_times(errors, n_features) + penalty * self.weights
        )
        return type(self)(
            errors.sum(keepdims=True),
            weight_gradient,
            sum_terms + (penalty - square_terms) * self.factors,
        )
