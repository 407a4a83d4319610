"""A linear classifier trained with positive-unlabelled (PU) learning.

Uses the risk estimator from Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator"
(2017). The class prior is the fraction of unlabelled examples that are positive, so the negative-class risk
is the loss on unlabelled examples minus the prior-weighted loss on positives, both against the negative label.
An estimate below zero can only come from overfitting, so it is clamped to zero.
"""

import numpy as np

from starmetrics.llm.learning import Adam, SparseRows, sigmoid

_STEPS, _RATE = 400, 0.2


def non_negative_risk(
    logits: np.ndarray, is_positive: np.ndarray, prior: float
) -> tuple[float, np.ndarray]:
    """Return the non-negative logistic risk and the per-logit gradient for the descent step.

    When the negative-class risk is below zero, return its negated gradient so that the step increases it.
    """
    pos_weights = prior * is_positive / is_positive.sum()
    neg_weights = ~is_positive / (~is_positive).sum() - pos_weights
    pos_risk = pos_weights @ np.logaddexp(0, -logits)
    neg_risk = neg_weights @ np.logaddexp(0, logits)
    probabilities = sigmoid(logits)
    if neg_risk < 0:
        return pos_risk, -neg_weights * probabilities
    return (
        pos_risk + neg_risk,
        pos_weights * (probabilities - 1) + neg_weights * probabilities,
    )


def fit_positive_unlabelled(
    rows: SparseRows,
    is_positive: np.ndarray,
    prior: float,
    num_features: int,
    penalty: float = 1e-4,
) -> tuple[float, np.ndarray]:
    """Fit the bias and weights with an L1 penalty. Fall back to the prior if either kind of example is missing.

    Weights are constrained to be non-negative, so no feature can cancel the evidence of another.
    """
    prior = np.clip(prior, 1e-6, 1 - 1e-6)
    bias = np.log([prior / (1 - prior)])
    weights = np.zeros(num_features)
    if is_positive.any() and not is_positive.all():
        bias_optimiser = Adam(bias)
        weight_optimiser = Adam(weights)
        for step in range(_STEPS):
            _, gradients = non_negative_risk(
                bias + rows.times(weights), is_positive, prior
            )
            learning_rate = _RATE * (1 - step / _STEPS)
            bias_optimiser.step(gradients.sum(), learning_rate)
            weight_optimiser.step(
                rows.transposed_times(gradients, num_features) + penalty, learning_rate
            )
            np.maximum(weights, 0, out=weights)
    return float(bias[0]), weights
