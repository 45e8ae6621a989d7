"""A generative label model for noisy, correlated labeling functions (LFs).

Each LF either fires or abstains on a document. Given the document's latent class, the votes follow
a forest of pairwise dependencies (Chow and Liu, 1968), so redundant LFs are not double-counted.
Expectation maximisation (EM) fits the forest and the firing rates jointly. It needs only the count
of each vote pattern, and uses a document's label when one is available.
"""

from dataclasses import dataclass

import numpy as np

_TOLERANCE = 1e-9
_SMOOTHING = 0.1


@dataclass(frozen=True)
class LabelModel:
    """The class prior, each LF's parent, and the firing `rates[class, LF, parent's vote]`.

    `accuracies` holds the probability of the positive class given that an LF fires. `correlations`
    holds the correlations between LFs conditional on the class. A tree's root is its own parent.
    """

    prior: float
    parents: np.ndarray
    rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, n_unlabelled: np.ndarray, n_by_label: np.ndarray
    ) -> "LabelModel":
        """Fit to binary `votes[pattern, LF]`, with `n_by_label[class, pattern]` labelled rows.

        Runs EM until the log-likelihood converges.
        """
        posterior = 1 - 0.5 ** votes.sum(axis=1)
        prev_log_likelihood = -np.inf
        while True:
            model = cls._estimate(
                votes, n_by_label + n_unlabelled * np.stack([1 - posterior, posterior])
            )
            log_joint = model._log_joint(votes)
            log_marginal = np.logaddexp(*log_joint)
            log_likelihood = (
                n_by_label * log_joint
            ).sum() + n_unlabelled @ log_marginal
            if log_likelihood - prev_log_likelihood <= _TOLERANCE * (
                1 + abs(log_likelihood)
            ):
                return model
            posterior = np.exp(log_joint[1] - log_marginal)
            prev_log_likelihood = log_likelihood

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of the positive class for each row of votes."""
        log_joint = self._log_joint(votes)
        return np.exp(log_joint[1] - np.logaddexp(*log_joint))

    def _log_joint(self, votes: np.ndarray) -> np.ndarray:
        rates = self.rates[:, np.arange(len(self.parents)), votes[:, self.parents]]
        log_likelihoods = np.log(np.where(votes, rates, 1 - rates)).sum(axis=2)
        return log_likelihoods + np.log([[1 - self.prior], [self.prior]])

    @classmethod
    def _estimate(cls, votes: np.ndarray, weights: np.ndarray) -> "LabelModel":
        prior = (weights[1].sum() + _SMOOTHING) / (weights.sum() + 2 * _SMOOTHING)
        one_hot = np.stack([1 - votes, votes], axis=2)
        n_lfs = votes.shape[1]
        flat = one_hot.reshape(len(votes), 2 * n_lfs).astype(float)
        # Pseudocounts are proportional to the prior, so an LF that never fired is uninformative.
        pair_counts = np.stack(
            [(flat.T * class_weights) @ flat for class_weights in weights]
        )
        pair_counts += _SMOOTHING * np.array([1 - prior, prior])[:, None, None]
        pair_counts = pair_counts.reshape(2, n_lfs, 2, n_lfs, 2)
        row_totals = pair_counts.sum(axis=4, keepdims=True)
        col_totals = pair_counts.sum(axis=2, keepdims=True)
        expected_counts = (
            row_totals * col_totals / row_totals.sum(axis=2, keepdims=True)
        )
        mutual_info = (pair_counts * np.log(pair_counts / expected_counts)).sum(
            axis=(0, 2, 4)
        )
        lf_idx = np.arange(n_lfs)
        parents = _maximum_spanning_tree(mutual_info)
        # Keep an edge only if its likelihood gain exceeds the BIC penalty for its two parameters.
        parents = np.where(
            mutual_info[lf_idx, parents] > np.log1p(weights.sum()), parents, lf_idx
        )

        fire_counts = row_totals[:, :, 1, 0, 0]
        is_root = parents == lf_idx
        rates = (pair_counts[:, :, 1] / col_totals[:, :, 0])[:, lf_idx, parents]
        rates[:, is_root] = (fire_counts / row_totals[:, :, :, 0, 0].sum(axis=2))[
            :, is_root, None
        ]
        covariances = (pair_counts - expected_counts)[:, :, 1, :, 1].sum(axis=0)
        std_devs = np.sqrt(np.maximum(covariances.diagonal(), 1e-12))
        correlations = covariances / np.outer(std_devs, std_devs)
        return cls(
            prior,
            parents,
            rates,
            fire_counts[1] / fire_counts.sum(axis=0),
            correlations,
        )


def _maximum_spanning_tree(edge_weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning tree rooted at 0, by Prim's algorithm."""
    parents = np.zeros(len(edge_weights), int)
    best_weights = edge_weights[0].copy()
    unvisited = np.arange(len(edge_weights)) > 0
    while unvisited.any():
        node = np.where(unvisited, best_weights, -np.inf).argmax()
        unvisited[node] = False
        improved = unvisited & (edge_weights[node] > best_weights)
        parents[improved], best_weights[improved] = node, edge_weights[node, improved]
    return parents
