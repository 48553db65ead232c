"""Estimate the accuracy of overlapping, conflicting labellers without ground-truth labels.

See Dawid and Skene, "Maximum Likelihood Estimation of Observer Error-Rates Using the EM
Algorithm" (1979).
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

BAD, GOOD, ABSTAIN = 0, 1, 2

_PSEUDO_COUNT = 0.5
_MAX_ITERATIONS = 500
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class LabelModel:
    """Class priors (``shares``) and vote likelihoods (``chances[labeller, class, vote]``).

    Labellers are assumed to be conditionally independent given the class. Abstention is modelled
    as a vote, since it is informative for a labeller that only ever casts negative votes.
    """

    shares: np.ndarray
    chances: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> Self:
        """Fit by expectation-maximisation over distinct vote patterns, weighted by ``counts``.

        Initialising from the majority vote determines which latent class is the good one.
        """
        one_hot_votes = np.eye(3)[votes]
        posteriors = one_hot_votes[:, :, :ABSTAIN].sum(axis=1) + _TOLERANCE
        posteriors /= posteriors.sum(axis=1, keepdims=True)
        for _ in range(_MAX_ITERATIONS):
            weighted = posteriors * counts[:, None]
            class_counts = weighted.sum(axis=0) + _PSEUDO_COUNT
            vote_counts = (
                np.einsum("rc,rlv->lcv", weighted, one_hot_votes) + _PSEUDO_COUNT
            )
            model = cls(
                class_counts / class_counts.sum(),
                vote_counts / vote_counts.sum(axis=2, keepdims=True),
            )
            previous = posteriors
            posteriors = model._beliefs(votes)
            if np.allclose(posteriors, previous, rtol=0, atol=_TOLERANCE):
                break
        return model

    @property
    def accuracies(self) -> np.ndarray:
        """The estimated accuracy of each labeller, excluding abstentions."""
        joint = self.shares[:, None] * self.chances[:, :, :ABSTAIN]
        return np.trace(joint, axis1=1, axis2=2) / joint.sum(axis=(1, 2))

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the good class for each row of votes."""
        return self._beliefs(votes)[:, GOOD]

    def _beliefs(self, votes: np.ndarray) -> np.ndarray:
        log_likelihood = np.einsum(
            "rlv,lcv->rc", np.eye(3)[votes], np.log(self.chances)
        )
        log_joint = np.log(self.shares) + log_likelihood
        return np.exp(log_joint - np.logaddexp.reduce(log_joint, axis=1, keepdims=True))
