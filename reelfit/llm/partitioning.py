"""Learn a vector space partitioning from a sample using a balanced graph cut and a classifier."""

from dataclasses import dataclass

import numpy as np

from reelfit.llm.arrays import concat_ranges, find_runs

_MAX_IMBALANCE = 1.05
_MIN_CUT_GAIN = 1e-3
_MIN_LOSS_GAIN = 1e-4
_RIDGE_PENALTY = 1e-5


@dataclass(frozen=True)
class Router:
    """Softmax regression that maps a normalized vector to the partitions holding its neighbours."""

    weights: np.ndarray
    intercepts: np.ndarray

    @classmethod
    def fit(cls, vectors: np.ndarray, targets: np.ndarray) -> "Router":
        """Fit soft labels `targets[vector, partition]` (rows sum to 1) until the loss converges."""
        unit = l2_normalize(vectors)
        mean = unit.mean(axis=0)
        variances, eigenvectors = np.linalg.eigh(
            (unit - mean).T @ (unit - mean) / len(unit)
        )
        whitening = eigenvectors / np.sqrt(variances + 1e-3 * variances.mean() + 1e-12)
        inputs = np.column_stack([(unit - mean) @ whitening, np.ones(len(unit))])

        def compute_loss_and_grad(weights: np.ndarray) -> tuple[float, np.ndarray]:
            logits = inputs @ weights
            logits -= logits.max(axis=1, keepdims=True)
            exp_logits = np.exp(logits)
            sum_exp = exp_logits.sum(axis=1, keepdims=True)
            loss = (np.log(sum_exp).sum() - (targets * logits).sum()) / len(inputs)
            grad = inputs.T @ (exp_logits / sum_exp - targets) / len(inputs)
            return (
                loss + _RIDGE_PENALTY * (weights**2).sum() / 2,
                grad + _RIDGE_PENALTY * weights,
            )

        weights, step_size = np.zeros((inputs.shape[1], targets.shape[1])), float(
            targets.shape[1]
        )
        loss, grad = compute_loss_and_grad(weights)
        while step_size * (grad**2).sum() > _MIN_LOSS_GAIN:
            new_loss, new_grad = compute_loss_and_grad(
                new_weights := weights - step_size * grad
            )
            if new_loss < loss - step_size * (grad**2).sum() / 4:
                weights, loss, grad, step_size = (
                    new_weights,
                    new_loss,
                    new_grad,
                    1.25 * step_size,
                )
            else:
                step_size /= 2
        coefficients = whitening @ weights[:-1]
        return cls(coefficients, weights[-1] - mean @ coefficients)

    def logits(self, vectors: np.ndarray) -> np.ndarray:
        """Return the unnormalized log probability of each partition for each vector."""
        return l2_normalize(vectors) @ self.weights + self.intercepts

    def log_probabilities(self, vectors: np.ndarray) -> np.ndarray:
        """Return the log probability of each partition for each vector."""
        logits = self.logits(vectors)
        logits -= logits.max(axis=1, keepdims=True)
        return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))

    def without_unused(self, vectors: np.ndarray) -> "Router":
        """Return a router with only the partitions ranked first for at least one of `vectors`."""
        used = np.unique(self.logits(vectors).argmax(axis=1))
        return Router(self.weights[:, used], self.intercepts[used])


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale non-zero vectors to unit length, avoiding overflow and underflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def partition_graph(
    vectors: np.ndarray, neighbours: np.ndarray, n_parts: int
) -> np.ndarray:
    """Assign each node of the graph `neighbours[node]` to a partition, keeping the edge cut small.

    Initializes by recursive bisection of the vectors, then refines with size-constrained label
    propagation (Meyerhenke, Sanders and Schulz, 2014) until the cut stops improving.
    """
    n_nodes, degree = neighbours.shape
    labels = np.zeros(n_nodes, np.int64)
    _bisect(l2_normalize(vectors), np.arange(n_nodes), range(n_parts), labels)
    sources = np.repeat(np.arange(n_nodes), degree)
    src = np.append(sources, neighbours)
    dst = np.append(neighbours, sources)
    capacity = int(np.ceil(_MAX_IMBALANCE * n_nodes / n_parts))
    rng = np.random.default_rng(0)
    n_internal_edges = (labels[src] == labels[dst]).sum()
    while True:
        affinity = np.bincount(src * n_parts + labels[dst], minlength=n_nodes * n_parts)
        affinity = affinity.reshape(n_nodes, n_parts).astype(float)
        # Pin a random half of the nodes each iteration so neighbours do not just swap partitions.
        affinity[np.arange(n_nodes), labels] += np.where(
            rng.random(n_nodes) < 0.5, len(src), 0.5
        )
        new_labels = _assign_with_capacity(affinity, capacity)
        gain = (new_labels[src] == new_labels[dst]).sum() - n_internal_edges
        if gain <= _MIN_CUT_GAIN * n_internal_edges:
            return labels
        labels = new_labels
        n_internal_edges = n_internal_edges + gain


def _bisect(
    unit: np.ndarray, nodes: np.ndarray, names: range, labels: np.ndarray
) -> None:
    if len(names) == 1:
        labels[nodes] = names[0]
        return
    centred = unit[nodes] - unit[nodes].mean(axis=0)
    principal_axis = np.linalg.eigh(centred.T @ centred)[1][:, -1]
    ordered = nodes[np.argsort(centred @ principal_axis, kind="stable")]
    half = len(names) // 2
    split_idx = len(nodes) * half // len(names)
    _bisect(unit, ordered[:split_idx], names[:half], labels)
    _bisect(unit, ordered[split_idx:], names[half:], labels)


def _assign_with_capacity(affinity: np.ndarray, capacity: int) -> np.ndarray:
    """Assign each node to its best partition with spare capacity, prioritizing higher affinity."""
    labels = np.full(len(affinity), -1)
    free_slots = np.full(affinity.shape[1], capacity)
    while len(unassigned := np.flatnonzero(labels < 0)):
        preferred = np.where(free_slots > 0, affinity[unassigned], -1).argmax(axis=1)
        order = np.lexsort((-affinity[unassigned, preferred], preferred))
        unassigned = unassigned[order]
        preferred = preferred[order]
        accepted = concat_ranges(0, find_runs(preferred)[1]) < free_slots[preferred]
        labels[unassigned[accepted]] = preferred[accepted]
        free_slots -= np.bincount(preferred[accepted], minlength=len(free_slots))
    return labels
