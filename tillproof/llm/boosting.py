"""Histogram-based gradient-boosted trees with logistic loss, stored in flat arrays."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Forest:
    """An ensemble of complete binary trees of equal depth, stored one tree per array row.

    Node ``i`` has children ``2i + 1`` and ``2i + 2``. Values above a node's threshold go to the
    right child. Nodes that don't split have an infinite threshold.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    bias: float

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's probability of label 1, traversing all trees level by level."""
        n_trees, n_internal = self.features.shape
        tree = np.arange(n_trees)
        node = np.zeros((len(samples), n_trees), np.intp)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(samples, self.features[tree, node], axis=1)
            node = 2 * node + 1 + (values > self.thresholds[tree, node])
        return _sigmoid(self.bias + self.leaves[tree, node - n_internal].sum(axis=1))


@dataclass(frozen=True)
class Booster:
    """Gradient boosting trainer and its hyperparameters.

    ``l2`` regularises the leaf values, and ``min_hessian`` is the minimum hessian sum per leaf.
    """

    trees: int = 60
    depth: int = 4
    bins: int = 128
    learning_rate: float = 0.25
    l2: float = 1.0
    min_hessian: float = 0.25

    def fit(self, samples: np.ndarray, labels: np.ndarray) -> Forest:
        """Fit a forest to labels in [0, 1]. With no samples, the forest always predicts 0.5."""
        n_internal = 2**self.depth - 1
        forest = Forest(
            features=np.zeros((self.trees, n_internal), np.intp),
            thresholds=np.full((self.trees, n_internal), np.inf),
            leaves=np.zeros((self.trees, n_internal + 1)),
            bias=float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
        )
        if not len(samples):
            return forest
        edges = np.array([self._bin_edges(column) for column in samples.T])
        binned = np.array([np.searchsorted(*pair) for pair in zip(edges, samples.T)])
        margins = np.full(len(samples), forest.bias)
        sample_indices = np.arange(len(samples))
        for tree in range(self.trees):
            predicted = _sigmoid(margins)
            gradients = predicted - labels
            hessians = predicted * (1 - predicted)
            node = np.zeros(len(samples), np.intp)
            for width in 2 ** np.arange(self.depth):
                feature, split_bin = self._best_splits(
                    binned, node, width, gradients, hessians
                )
                forest.features[tree, width - 1 : 2 * width - 1] = feature
                forest.thresholds[tree, width - 1 : 2 * width - 1] = edges[
                    feature, split_bin
                ]
                node = 2 * node + (
                    binned[feature[node], sample_indices] > split_bin[node]
                )
            gradient_sums = np.bincount(node, gradients, n_internal + 1)
            hessian_sums = np.bincount(node, hessians, n_internal + 1)
            forest.leaves[tree] = (
                -self.learning_rate * gradient_sums / (hessian_sums + self.l2)
            )
            margins += forest.leaves[tree, node]
        return forest

    def _bin_edges(self, column: np.ndarray) -> np.ndarray:
        """Return the upper edges of quantile bins, each halfway to the next observed value."""
        values = np.append(np.unique(column), np.inf)
        quantiles = np.quantile(
            column, np.arange(1, self.bins + 1) / self.bins, method="lower"
        )
        return (
            quantiles + values[np.searchsorted(values, quantiles, side="right")]
        ) / 2

    def _best_splits(
        self, binned: np.ndarray, node: np.ndarray, width: int, *derivatives: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the highest-gain split (feature, last left-hand bin) for each node in a level."""
        flat_bins = binned + node * self.bins

        def cumulative_histograms(weights: np.ndarray) -> np.ndarray:
            histograms = [
                np.bincount(bin_ids, weights, width * self.bins)
                for bin_ids in flat_bins
            ]
            return (
                np.reshape(histograms, (-1, width, self.bins))
                .swapaxes(0, 1)
                .cumsum(axis=2)
            )

        g_left, h_left = map(cumulative_histograms, derivatives)
        g_total = g_left[..., -1:]
        h_total = h_left[..., -1:]
        gain = (
            g_left**2 / (h_left + self.l2)
            + (g_total - g_left) ** 2 / (h_total - h_left + self.l2)
            - g_total**2 / (h_total + self.l2)
        )
        is_valid_split = np.minimum(h_left, h_total - h_left) >= self.min_hessian
        gain = np.where(is_valid_split, gain, 0).reshape(width, -1)
        feature, split_bin = np.divmod(gain.argmax(axis=1), self.bins)
        return feature, np.where(gain.max(axis=1) > 0, split_bin, self.bins - 1)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
