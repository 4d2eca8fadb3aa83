"""Weak supervision: fit a label model from labeler votes of +1, -1 or 0 (abstain), without ground truth.

Based on Dawid and Skene (1979) and Ratner et al., "Data programming" (2016). Fitting needs only the frequency of each
distinct vote pattern. Spark aggregates those counts over the whole corpus, and this module operates on the counts.
"""

import numpy as np

from reviewmill.llm.logistic import sigmoid

# The prior accuracy is weighted as this many votes. Accuracies are clipped so no labeler is treated as adversarial.
_PRIOR_VOTES = 20
_LEAST_RELIABILITY = 0.55
_GREATEST_RELIABILITY = 0.99
_MAX_STEPS = 500
_TOLERANCE = 1e-9


def predict_positive_proba(votes: np.ndarray, accuracies: np.ndarray) -> np.ndarray:
    """Return the probability that the true label is +1 for each row of `votes`, assuming a uniform class prior."""
    return sigmoid(votes @ np.log(accuracies / (1 - accuracies)))


def estimate_labeler_accuracies(
    votes: np.ndarray, counts: np.ndarray, prior: np.ndarray | float = 0.8
) -> np.ndarray:
    """Estimate each labeler's (column's) accuracy, excluding abstentions, by expectation-maximisation from `prior`."""
    accuracies = np.full(votes.shape[1], prior)
    total = counts @ (votes != 0) + _PRIOR_VOTES
    for _ in range(_MAX_STEPS):
        p_positive = predict_positive_proba(votes, accuracies)[:, None]
        correct = (
            counts @ ((votes > 0) * p_positive + (votes < 0) * (1 - p_positive))
            + _PRIOR_VOTES * prior
        )
        previous = accuracies
        accuracies = (correct / total).clip(_LEAST_RELIABILITY, _GREATEST_RELIABILITY)
        if np.abs(accuracies - previous).max() < _TOLERANCE:
            break
    return accuracies
