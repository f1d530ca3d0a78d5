"""A binary linear-chain conditional random field (CRF), vectorized across sequences."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from ringback.llm.batches import lengths_to_offsets


@dataclass(frozen=True)
class Posterior:
    """The result of the forward-backward algorithm.

    Attributes:
        marginals: The marginal probability of label 1 for each item.
        transitions: The expected transition count for each pair of labels.
        log_partition: The log partition function, summed over all sequences.
    """

    marginals: np.ndarray
    transitions: np.ndarray
    log_partition: float


@dataclass(frozen=True)
class LinearChainCRF:
    """A linear-chain CRF with two labels.

    The emission score for label 1 is ``features @ weights``, and the transition score from label
    a to label b is ``transitions[a, b]``.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def infer(self, features: np.ndarray, lengths: np.ndarray) -> Posterior:
        """Run forward-backward on concatenated sequences of the given lengths, which may be 0."""
        emissions = np.zeros((len(features), 2))
        emissions[:, 1] = features @ self.weights.astype(features.dtype)
        timesteps = _indices_by_timestep(lengths)
        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        for idx in timesteps:
            forward[idx] += _forward_step(forward[idx - 1], self.transitions)
        for idx in reversed(timesteps):
            backward[idx - 1] = _forward_step(
                backward[idx] + emissions[idx], self.transitions.T
            )

        logits = forward + backward
        log_z = np.logaddexp(logits[:, 0], logits[:, 1])
        next_idx = np.concatenate([np.zeros(0, np.int64), *timesteps])
        next_scores = (backward + emissions - log_z[:, None])[next_idx]
        pair_probs = np.exp(
            forward[next_idx - 1, :, None] + self.transitions + next_scores[:, None, :]
        )
        starts = lengths_to_offsets(lengths)[:-1][lengths > 0]
        return Posterior(
            np.exp(logits[:, 1] - log_z), pair_probs.sum(0), log_z[starts].sum()
        )


def fit_crf(
    features: np.ndarray,
    labels: np.ndarray,
    lengths: np.ndarray,
    l2_penalty: float = 0.1,
) -> LinearChainCRF:
    """Fit a CRF by maximizing the log-likelihood minus ``l2_penalty / 2 * ||params||^2``."""
    next_idx = np.setdiff1d(np.arange(len(labels)), lengths_to_offsets(lengths))
    transition_counts = np.bincount(
        2 * labels[next_idx - 1] + labels[next_idx], minlength=4
    )
    observed = np.concatenate((labels @ features, transition_counts))

    def build_model(params: np.ndarray) -> LinearChainCRF:
        return LinearChainCRF(params[:-4], params[-4:].reshape(2, 2))

    def compute_loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        posterior = build_model(params).infer(features, lengths)
        expected = np.concatenate(
            (posterior.marginals @ features, posterior.transitions.ravel())
        )
        loss = posterior.log_partition + params @ (l2_penalty / 2 * params - observed)
        return loss, expected - observed + l2_penalty * params

    return build_model(
        _minimize_lbfgs(compute_loss_and_gradient, np.zeros(len(observed)))
    )


def _indices_by_timestep(lengths: np.ndarray) -> list[np.ndarray]:
    """Group the item indices of all sequences by timestep, starting from the second timestep."""
    order = np.argsort(-lengths, kind="stable")
    starts = lengths_to_offsets(lengths)[order]
    timesteps = np.arange(1, lengths.max(initial=0))
    active_counts = np.searchsorted(-lengths[order], -timesteps)
    return [
        starts[:count] + timestep for timestep, count in zip(timesteps, active_counts)
    ]


def _forward_step(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    return np.logaddexp(scores[:, :1] + transitions[0], scores[:, 1:] + transitions[1])


def _minimize_lbfgs(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iter: int = 100,
) -> np.ndarray:
    """Minimize a strictly convex loss using L-BFGS with backtracking line search.

    ``loss_fn`` must return the loss and its gradient.
    """
    loss, gradient = loss_fn(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=20)
    for _ in range(max_iter):
        step = -_apply_inverse_hessian(gradient, history)
        if -(gradient @ step) < 1e-6 * (1 + abs(loss)):
            break
        while (trial := loss_fn(params + step))[0] > loss + 1e-4 * (gradient @ step):
            step /= 2
        history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial
    return params


def _apply_inverse_hessian(
    vector: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return vector / max(np.linalg.norm(vector), 1)
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(step @ vector / (step @ grad_diff))
        vector = vector - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    vector = vector * (step @ grad_diff / (grad_diff @ grad_diff))
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        vector = vector + (alpha - grad_diff @ vector / (step @ grad_diff)) * step
    return vector
