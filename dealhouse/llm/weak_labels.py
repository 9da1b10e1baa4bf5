"""Weak supervision: estimate labeling function accuracies from their agreement alone."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GOOD, ABSTAIN, BAD = 1, 0, -1
MAX_LABELING_FUNCTIONS = 12

# Prior accuracy of a labeling function and its weight as a pseudo-count. A better-than-chance
# prior breaks the symmetry between good and bad, which agreement alone cannot do.
_PRIOR_ACCURACY = 0.8
_PRIOR_VOTES = 10
_TOLERANCE = 1e-9
_MAX_ITERATIONS = 1_000


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _log_odds(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good rows and the accuracy of each labeling function."""

    good_share: float
    accuracies: dict[str, float]

    def posterior(self) -> Column:
        """Return the probability that a row is good, given a vote column per labeling function."""
        logit = F.lit(float(_log_odds(self.good_share)))
        for name, accuracy in self.accuracies.items():
            logit += F.col(name) * float(_log_odds(accuracy))
        return 0.5 + 0.5 * F.tanh(logit / 2)


def fit_label_model(votes: DataFrame) -> LabelModel:
    """Estimate accuracies by expectation-maximization (Dawid and Skene, 1979) over all rows.

    Each column holds one labeling function's votes: ``GOOD``, ``BAD`` or ``ABSTAIN``. Votes are
    assumed to be conditionally independent given the true label. Spark counts the rows per vote
    pattern, and EM runs on the driver over those counts, of which there are at most
    ``3 ** MAX_LABELING_FUNCTIONS``.
    """
    if len(votes.columns) > MAX_LABELING_FUNCTIONS:
        raise ValueError(f"at most {MAX_LABELING_FUNCTIONS} labellers can be combined")
    pattern_counts = sorted(map(tuple, votes.groupBy(votes.columns).count().collect()))
    table = np.array(pattern_counts, float).reshape(-1, len(votes.columns) + 1)
    patterns, counts = table[:, :-1], table[:, -1]

    class_prior = 0.5
    accuracies = np.full(len(votes.columns), _PRIOR_ACCURACY)
    num_votes = counts @ (patterns != ABSTAIN)
    for _ in range(_MAX_ITERATIONS):
        num_good = counts * sigmoid(
            _log_odds(class_prior) + patterns @ _log_odds(accuracies)
        )
        num_correct = num_good @ (patterns == GOOD) + (counts - num_good) @ (
            patterns == BAD
        )
        prev_accuracies = accuracies
        class_prior = (num_good.sum() + 1) / (counts.sum() + 2)
        accuracies = (num_correct + _PRIOR_ACCURACY * _PRIOR_VOTES) / (
            num_votes + _PRIOR_VOTES
        )
        if np.abs(accuracies - prev_accuracies).max() < _TOLERANCE:
            break
    return LabelModel(float(class_prior), dict(zip(votes.columns, accuracies.tolist())))
