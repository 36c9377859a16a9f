"""A binary tree-structured conditional random field (CRF), with exact sum-product inference over a batch of trees."""

from dataclasses import dataclass

import numpy as np

from skyweave.llm.numerics import sigmoid

_LOGIT_CLAMP = 60.0
_TRAINING_STEPS = 60
_LEARNING_RATE = 0.3


class Forest:
    """A batch of trees processed level by level. Parents are indexed before children, and a root is its own parent."""

    def __init__(self, parents: np.ndarray, depths: np.ndarray) -> None:
        self.parents = parents
        self.roots, *self.levels = np.split(
            np.argsort(depths, kind="stable"), np.cumsum(np.bincount(depths))[:-1]
        )
        self.tree = np.cumsum(depths == 0) - 1

    def inherited(self, flags: np.ndarray) -> np.ndarray:
        """Return whether each node or any of its ancestors is flagged."""
        flags = flags.copy()
        for nodes in self.levels:
            flags[nodes] |= flags[self.parents[nodes]]
        return flags

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        """Return the sum of ``values`` over each node and its descendants."""
        sums = values.astype(float)
        for nodes in reversed(self.levels):
            np.add.at(sums, self.parents[nodes], sums[nodes])
        return sums

    def tree_sums(self, values: np.ndarray) -> np.ndarray:
        """For each node, return the sum of ``values`` over the tree that contains it."""
        return np.bincount(self.tree, values)[self.tree]

    def best(self, scores: np.ndarray) -> np.ndarray:
        """Flag the node with the highest positive score in each tree. Ties go to the last, and thus innermost, node."""
        max_nodes = np.flatnonzero(
            (scores > 0)
            & (scores == np.maximum.reduceat(scores, self.roots)[self.tree])
        )
        flags = np.zeros(len(scores), bool)
        flags[max_nodes[np.diff(self.tree[max_nodes], append=-1) != 0]] = True
        return flags


def sum_product(
    forest: Forest, unary: np.ndarray, pairwise: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's marginal probability of state 1 and the expected edge count per (parent, child) state pair.

    ``unary`` holds each node's local log-odds, and ``pairwise[parent, child]`` the log-potential shared by all edges.
    """
    subtree_logits = unary.astype(float)
    for nodes in reversed(forest.levels):
        messages = np.logaddexp(
            pairwise[:, :1], pairwise[:, 1:] + subtree_logits[nodes]
        )
        np.add.at(subtree_logits, forest.parents[nodes], messages[1] - messages[0])

    marginals = sigmoid(subtree_logits)
    edge_counts = np.zeros((2, 2))
    for nodes in forest.levels:
        parent_marginals = marginals[forest.parents[nodes]]
        parent_probs = np.stack([1 - parent_marginals, parent_marginals])
        joint_probs = parent_probs * sigmoid(
            pairwise[:, 1:] - pairwise[:, :1] + subtree_logits[nodes]
        )
        marginals[nodes] = joint_probs.sum(axis=0)
        edge_counts += np.column_stack(
            [(parent_probs - joint_probs).sum(axis=1), joint_probs.sum(axis=1)]
        )
    return marginals, edge_counts


@dataclass(frozen=True)
class TreeModel:
    """CRF parameters: the node feature weights and the pairwise parent-child log-potentials."""

    weights: np.ndarray
    pair: np.ndarray

    def marginals(self, forest: Forest, features: np.ndarray) -> np.ndarray:
        """Return each node's marginal probability of state 1."""
        return sum_product(forest, features @ self.weights, self.pair)[0]

    def trained(
        self,
        forest: Forest,
        features: np.ndarray,
        labels: np.ndarray,
        l2_penalty: float,
    ) -> "TreeModel":
        """Return a model fitted to ``labels`` (1, -1, or 0 if unknown) under a Gaussian prior centered on this model.

        The likelihood gradient is the expected feature sum with the labels clamped, minus the unclamped expectation.
        """
        initial_params = np.concatenate([self.weights, self.pair.ravel()])
        params = initial_params.copy()
        squared_gradient_sum = np.full(len(initial_params), 1e-4)
        for _ in range(_TRAINING_STEPS):
            unary = features @ params[:-4]
            pairwise = params[-4:].reshape(2, 2)
            marginals, edge_counts = sum_product(forest, unary, pairwise)
            clamped_marginals, clamped_edge_counts = sum_product(
                forest, unary + _LOGIT_CLAMP * labels, pairwise
            )
            gradient = np.concatenate(
                [
                    (clamped_marginals - marginals) @ features,
                    (clamped_edge_counts - edge_counts).ravel(),
                ]
            )
            gradient = gradient / max(1, np.count_nonzero(labels)) - l2_penalty * (
                params - initial_params
            )
            squared_gradient_sum += gradient**2
            params += _LEARNING_RATE * gradient / np.sqrt(squared_gradient_sum)
        return TreeModel(params[:-4], params[-4:].reshape(2, 2))
