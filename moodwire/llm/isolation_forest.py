"""Isolation forest for anomaly detection (Liu, Ting and Zhou, 2008).

Outliers take fewer random splits to isolate than normal points.
"""

import math
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class IsolationForest:
    """An ensemble of complete binary trees, stored as one array row per tree.

    The children of node ``n`` are ``2n`` and ``2n + 1``. An unsplit node has an infinite threshold
    in ``cuts``, so all its points are routed to the same leaf. Each leaf stores the path length of
    the points that reach it.
    """

    features: np.ndarray
    cuts: np.ndarray
    path_lengths: np.ndarray
    sample_size: int

    @classmethod
    def fit(
        cls,
        points: np.ndarray,
        num_trees: int = 200,
        sample_size: int = 256,
        seed: int = 0,
    ) -> "IsolationForest":
        """Fit each tree on its own subsample of normal points, whose features must be in [0, 1].

        Split thresholds are drawn from the node's whole subrange, not just between its points.
        This isolates distant outliers quickly, even on a feature that was constant in training.
        """
        rng = np.random.default_rng(seed)
        sample_size = min(sample_size, len(points))
        depth = 2 + math.ceil(math.log2(max(sample_size, 2)))
        shape = num_trees, 2**depth
        forest = cls(
            np.zeros(shape, np.int8),
            np.full(shape, np.inf),
            np.zeros(shape),
            sample_size,
        )
        for tree_index in range(num_trees):
            sample = points[rng.choice(len(points), sample_size, replace=False)]
            forest._grow(tree_index, sample, rng)
        return forest

    def score(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores from 0 to 1. A shorter mean path length gives a higher score."""
        num_trees, num_leaves = self.cuts.shape
        rows = np.arange(len(points))
        total_path_length = np.zeros(len(points))
        for features, thresholds, path_lengths in zip(
            self.features, self.cuts, self.path_lengths
        ):
            nodes = np.ones(len(points), np.int64)
            for _ in range(num_leaves.bit_length() - 1):
                nodes = 2 * nodes + (points[rows, features[nodes]] >= thresholds[nodes])
            total_path_length += path_lengths[nodes - num_leaves]
        return 2 ** (
            -total_path_length
            / num_trees
            / max(_average_path_length(self.sample_size), 1)
        )

    def _grow(
        self, tree_index: int, sample: np.ndarray, rng: np.random.Generator
    ) -> None:
        num_leaves = self.cuts.shape[1]
        num_features = sample.shape[1]
        stack = [(1, sample, np.zeros(num_features), np.ones(num_features))]
        while stack:
            node, points, low, high = stack.pop()
            if len(points) <= 1 or node >= num_leaves:
                leaf = (
                    node << (num_leaves.bit_length() - node.bit_length())
                ) - num_leaves
                self.path_lengths[tree_index, leaf] = (
                    node.bit_length() - 1 + _average_path_length(len(points))
                )
                continue
            feature = rng.integers(num_features)
            threshold = rng.uniform(low[feature], high[feature])
            self.features[tree_index, node], self.cuts[tree_index, node] = (
                feature,
                threshold,
            )
            is_above = points[:, feature] >= threshold
            is_split_feature = np.arange(num_features) == feature
            stack.append(
                (
                    2 * node,
                    points[~is_above],
                    low,
                    np.where(is_split_feature, threshold, high),
                )
            )
            stack.append(
                (
                    2 * node + 1,
                    points[is_above],
                    np.where(is_split_feature, threshold, low),
                    high,
                )
            )


def _average_path_length(num_points: int) -> float:
    """Return the expected number of further splits to isolate one of ``num_points`` points."""
    if num_points <= 2:
        return max(num_points - 1, 0)
    return (
        2 * (math.log(num_points - 1) + np.euler_gamma)
        - 2 * (num_points - 1) / num_points
    )
