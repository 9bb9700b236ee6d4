"""Estimate labeller reliability from agreement, without ground truth (based on Dawid and Skene, 1979)."""

from dataclasses import dataclass

import numpy as np

BAD, ABSTAIN, GOOD = 0, 1, 2

# Pseudo-counts per true class. They encode a better-than-chance prior and avoid zero probabilities.
_PRIOR_VOTES = np.array([[1.0, 0.5, 0.25], [0.25, 0.5, 1.0]])
_TOLERANCE = 1e-9
_MAX_ITERATIONS = 1_000


@dataclass(frozen=True)
class LabelModel:
    """Vote probabilities `chances[labeller, true_class, vote]` and class priors `shares` (0 is bad, 1 is good)."""

    chances: np.ndarray
    shares: np.ndarray

    @property
    def accuracies(self) -> np.ndarray:
        """The accuracy of each labeller, excluding abstentions."""
        joint = self.chances * self.shares[:, None]
        return (joint[:, 0, BAD] + joint[:, 1, GOOD]) / joint[:, :, [BAD, GOOD]].sum(
            axis=(1, 2)
        )

    @property
    def evidence(self) -> np.ndarray:
        """The log-likelihood ratio of good to bad, indexed by labeller and vote."""
        return np.log(self.chances[:, 1] / self.chances[:, 0])

    @property
    def prior_log_odds(self) -> float:
        return float(np.log(self.shares[1] / self.shares[0]))

    def posterior(self, vote_patterns: np.ndarray) -> np.ndarray:
        """Return the probability that the document is good for each row of votes."""
        log_odds = self.prior_log_odds + self.evidence[
            np.arange(vote_patterns.shape[1]), vote_patterns
        ].sum(axis=1)
        return (1 + np.tanh(log_odds / 2)) / 2


def fit_label_model(vote_patterns: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit the model by expectation-maximisation over distinct vote patterns and their document counts."""
    one_hot_votes = np.eye(3)[vote_patterns]
    # Few documents fail every check, so initialise as bad on any BAD vote rather than by majority vote.
    prob_good = 1.0 - (vote_patterns == BAD).any(axis=1)
    for _ in range(_MAX_ITERATIONS):
        class_counts = np.stack([1 - prob_good, prob_good]) * counts
        vote_counts = (
            np.einsum("tp,plv->ltv", class_counts, one_hot_votes) + _PRIOR_VOTES
        )
        model = LabelModel(
            vote_counts / vote_counts.sum(axis=2, keepdims=True),
            (class_counts.sum(axis=1) + 1) / (counts.sum() + 2),
        )
        prev_prob_good = prob_good
        prob_good = model.posterior(vote_patterns)
        if np.abs(prob_good - prev_prob_good).max(initial=0) < _TOLERANCE:
            break
    return model
