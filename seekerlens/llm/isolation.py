"""Isolation forest (Liu, Ting and Zhou, 2008): outliers take fewer random splits to isolate."""

from typing import NamedTuple

import numpy as np


class IsolationForest(NamedTuple):
    """Full binary trees stored as arrays, one row per tree; node n has children 2n and 2n + 1.

    Branches that terminate early are padded with infinite thresholds, so samples always go left.
    `lengths` holds the path length at each leaf, normalized by the expected path length.
    """

    features: np.ndarray
    thresholds: np.ndarray
    lengths: np.ndarray

    @staticmethod
    def grow(
        samples: np.ndarray, trees: int, rows_per_tree: int, seed: int
    ) -> "IsolationForest":
        """Fit each tree on an independent subsample. Fewer than two samples produce no splits."""
        rng = np.random.default_rng(seed)
        sample_size = min(len(samples), rows_per_tree)
        max_depth = max(sample_size - 1, 0).bit_length()
        shape = (trees, 1 << max_depth)
        forest = IsolationForest(
            np.zeros(shape, np.int64), np.full(shape, np.inf), np.ones(shape)
        )
        for tree in range(trees if sample_size > 1 else 0):
            stack = [
                (1, 0, samples[rng.choice(len(samples), sample_size, replace=False)])
            ]
            while stack:
                node, depth, node_samples = stack.pop()
                min_values = node_samples.min(0)
                max_values = node_samples.max(0)
                splittable_features = np.flatnonzero(min_values < max_values)
                if depth == max_depth or not len(splittable_features):
                    leaf = (node << (max_depth - depth)) - (1 << max_depth)
                    forest.lengths[tree, leaf] = (
                        depth + average_path_length(len(node_samples))
                    ) / average_path_length(sample_size)
                    continue
                feature = splittable_features[rng.integers(len(splittable_features))]
                max_threshold = np.nextafter(max_values[feature], -np.inf)
                threshold = min(
                    rng.uniform(min_values[feature], max_values[feature]), max_threshold
                )
                forest.features[tree, node], forest.thresholds[tree, node] = (
                    feature,
                    threshold,
                )
                right_mask = node_samples[:, feature] > threshold
                stack.append((2 * node, depth + 1, node_samples[~right_mask]))
                stack.append((2 * node + 1, depth + 1, node_samples[right_mask]))
        return forest

    def anomaly(self, samples: np.ndarray) -> np.ndarray:
        """Return anomaly scores in [0, 1]: 0.5 at the expected path length, higher if shorter."""
        num_leaves = self.lengths.shape[1]
        sample_idx = np.arange(len(samples))
        total_path_length = np.zeros(len(samples))
        for features, thresholds, lengths in zip(*self):
            nodes = np.ones(len(samples), np.int64)
            for _ in range(num_leaves.bit_length() - 1):
                nodes = 2 * nodes + (
                    samples[sample_idx, features[nodes]] > thresholds[nodes]
                )
            total_path_length += lengths[nodes - num_leaves]
        return 2 ** (-total_path_length / len(self.lengths))


def average_path_length(num_samples: int) -> float:
    """Return the expected number of random splits to isolate one of `num_samples` samples."""
    return 2 * sum(1 / i for i in range(2, num_samples + 1))
