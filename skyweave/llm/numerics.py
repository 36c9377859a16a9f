"""Hashing and in-memory model fitting utilities shared by several operators."""

import numpy as np

GOLDEN_RATIO_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on 64-bit integers where each input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    prior: np.ndarray,
) -> np.ndarray:
    """Fit MAP logistic regression weights to targets in [0, 1], with a unit Gaussian prior centred on ``prior``.

    Weights that the data does not constrain stay at the prior. Uses Newton's method with a step-halving line search.
    """

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            sample_weights @ (np.logaddexp(0, logits) - targets * logits)
            + np.sum((weights - prior) ** 2) / 2
        )

    weights = prior.astype(float)
    while True:
        probs = sigmoid(features @ weights)
        gradient = features.T @ (sample_weights * (probs - targets)) + weights - prior
        hessian = features.T * (
            sample_weights * probs * (1 - probs)
        ) @ features + np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        prev_loss = loss(weights)
        while loss(weights - step) > prev_loss:
            step /= 2
        weights = weights - step
        if prev_loss - loss(weights) < 1e-9:
            return weights
