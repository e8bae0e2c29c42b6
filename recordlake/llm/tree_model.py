"""A tree-structured conditional random field with binary node states: off (0) or on (1).

Potentials are defined only on parent-child edges. A node that is off scores 0. A node that is on
scores the dot product of its features and the weights for its parent's state. A root is treated as
having a parent that is on. Sum-product belief propagation computes exact marginals in one upward
and one downward pass.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np


@dataclass(frozen=True)
class Forest:
    """A batch of trees stored in flat arrays, so each level can be vectorized across all trees.

    A root has depth 0 and is its own parent.
    """

    parents: np.ndarray
    depths: np.ndarray
    features: np.ndarray

    @cached_property
    def levels(self) -> list[np.ndarray]:
        """Node indices grouped by depth."""
        order = np.argsort(self.depths, kind="stable")
        return np.split(order, np.flatnonzero(np.diff(self.depths[order])) + 1)


def compute_joint_marginals(forest: Forest, weights: np.ndarray) -> np.ndarray:
    """Return P(node on, parent off) and P(node on, parent on) for each node.

    Each row sums to the node's marginal probability of being on.
    """
    scores = (forest.features @ weights).astype(np.float64)
    roots, *non_root_levels = forest.levels

    # Upward pass: sum the messages from each node's children, as log odds of the node being on.
    child_log_odds = np.zeros(len(scores))
    for level in reversed(non_root_levels):
        message = np.logaddexp(0, scores[level] + child_log_odds[level, None])
        np.add.at(child_log_odds, forest.parents[level], message[:, 1] - message[:, 0])

    # Downward pass: the parent's marginal summarizes the evidence from the rest of the tree.
    joint = 0.5 + 0.5 * np.tanh((scores + child_log_odds[:, None]) / 2)
    joint[roots, 0] = 0
    for level in non_root_levels:
        parent_marginal = joint[forest.parents[level]].sum(axis=1)
        joint[level] *= np.column_stack([1 - parent_marginal, parent_marginal])
    return joint


def fit_weights(
    forest: Forest, labels: np.ndarray, l2_penalty: float = 1.0, num_steps: int = 200
) -> np.ndarray:
    """Maximize the L2-regularized log-likelihood of the boolean `labels` using Adam."""
    parent_on = labels[forest.parents] | (forest.depths == 0)
    observed = np.column_stack([labels & ~parent_on, labels & parent_on])
    weights, first_moment, second_moment = np.zeros(
        (3, forest.features.shape[1], 2), np.float32
    )
    for step in range(1, num_steps + 1):
        residuals = (observed - compute_joint_marginals(forest, weights)).astype(
            np.float32
        )
        gradient = forest.features.T @ residuals - l2_penalty * weights
        first_moment += 0.2 * (gradient - first_moment)
        second_moment += 0.1 * (gradient * gradient - second_moment)
        direction = (
            first_moment
            / (1 - 0.8**step)
            / (np.sqrt(second_moment / (1 - 0.9**step)) + 1e-6)
        )
        weights += 0.2 * (1 - step / num_steps) * direction
    return weights
