"""Vectorized weight estimation for many small mixture models with known components.

Weight arrays have one row per component and one column per document.
"""

from dataclasses import dataclass

import numpy as np

from shoptrail.llm.blocks import lengths_to_offsets

TOLERANCE = 2e-3


@dataclass(frozen=True)
class Observations:
    """The distinct words of each document, concatenated. All ``lengths`` must be at least 1.

    Each word has a count and a column in ``likelihoods`` with one positive value per component.
    """

    likelihoods: np.ndarray
    counts: np.ndarray
    lengths: np.ndarray

    def of(self, doc_mask: np.ndarray) -> "Observations":
        """Return the observations for the documents selected by ``doc_mask``."""
        if doc_mask.all():
            return self
        word_indices = np.flatnonzero(np.repeat(doc_mask, self.lengths))
        likelihoods = self.likelihoods.take(word_indices, axis=1)
        return Observations(
            likelihoods, self.counts[word_indices], self.lengths[doc_mask]
        )

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values`` per document, weighted by word count."""
        starts = lengths_to_offsets(self.lengths)[:-1]
        return np.add.reduceat(word_values * self.counts, starts, axis=-1).astype(
            np.float64
        )

    def joint(self, weights: np.ndarray) -> np.ndarray:
        """Return each (component, word) joint probability under the document's mixture weights."""
        return (
            np.repeat(weights.astype(np.float32), self.lengths, axis=1)
            * self.likelihoods
        )

    def log_likelihood(self, weights: np.ndarray) -> np.ndarray:
        """Return the log-likelihood of each document under its mixture weights."""
        return self.total(np.log(self.joint(weights).sum(axis=0)))


def estimate_shares(
    observations: Observations, component_mask: np.ndarray
) -> np.ndarray:
    """Run expectation-maximisation to convergence over each document's allowed components."""
    weights = component_mask / component_mask.sum(axis=0)
    active_docs = np.arange(weights.shape[1])
    while len(active_docs):
        joint = observations.joint(weights[:, active_docs])
        expected_counts = observations.total(joint / joint.sum(axis=0))
        new_weights = expected_counts / expected_counts.sum(axis=0)
        unconverged = (
            np.abs(new_weights - weights[:, active_docs]).max(axis=0) > TOLERANCE
        )
        weights[:, active_docs] = new_weights
        active_docs = active_docs[unconverged]
        observations = observations.of(unconverged)
    return weights


def select_mixtures(
    observations: Observations, penalty_per_word: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return mixture weights chosen by forward selection, and the top component's confidence.

    Each additional component must improve the log-likelihood by more than the Bayesian information
    criterion (BIC) penalty ``log(word_count) / 2``, plus ``penalty_per_word`` for each word. The
    confidence is the probability of the top component relative to the excluded components.
    """
    all_components = np.ones(
        (len(observations.likelihoods), len(observations.lengths)), bool
    )
    component_order = np.argsort(
        -estimate_shares(observations, all_components), axis=0, kind="stable"
    )
    rank = np.argsort(component_order, axis=0)
    doc_indices = np.arange(len(observations.lengths))
    word_counts = observations.total(np.float32(1))
    penalty = np.log(word_counts) / 2 + penalty_per_word * word_counts
    component_loglik = observations.total(np.log(observations.likelihoods))

    weights = (rank == 0).astype(float)
    loglik = component_loglik[component_order[0], doc_indices]
    active_docs = doc_indices
    for num_components in range(2, len(rank) + 1):
        trial_weights = estimate_shares(
            observations, rank[:, active_docs] < num_components
        )
        trial_loglik = observations.log_likelihood(trial_weights)
        improved = trial_loglik - loglik[active_docs] > penalty[active_docs]
        if not improved.any():
            break
        active_docs = active_docs[improved]
        observations = observations.of(improved)
        weights[:, active_docs], loglik[active_docs] = (
            trial_weights[:, improved],
            trial_loglik[improved],
        )

    top_loglik = component_loglik[weights.argmax(axis=0), doc_indices]
    excluded_loglik = np.logaddexp.reduce(
        np.where(weights > 0, -np.inf, component_loglik), axis=0
    )
    return weights, np.exp(top_loglik - np.logaddexp(top_loglik, excluded_loglik))
