"""A linear-chain conditional random field (CRF) with binary labels.

The score of a label sequence is the sum of the scores of items labelled 1, minus ``switch_cost``
for each label change between adjacent items. With binary labels, this single cost and the item
features can represent any transition matrix.

Sequences are processed in batches, stored as a flat array with sequence offsets.
"""

from collections.abc import Callable
from functools import cached_property

import numpy as np

from starmart.llm import ragged

CERTAIN_LOG_ODDS = 40.0

# Beyond this many decimal places, probabilities depend on how the sequences were batched.
DIGITS = 11

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


class Posterior:
    """Forward-backward inference. Each message is a scalar holding the odds of label 1."""

    def __init__(
        self, scores: np.ndarray, offsets: np.ndarray, switch_cost: float
    ) -> None:
        self._offsets = offsets
        self._odds = np.exp(
            np.clip(scores, -CERTAIN_LOG_ODDS, CERTAIN_LOG_ODDS), dtype=np.float64
        )
        # Weight of a label change before each item. A 1 at boundaries keeps sequences independent.
        self._switch = np.full(
            len(scores) + 1,
            np.exp(-np.clip(switch_cost, -CERTAIN_LOG_ODDS, CERTAIN_LOG_ODDS)),
        )
        self._switch[offsets] = 1
        self._forward = _propagate_messages(self._odds, self._switch[:-1])

    @cached_property
    def marginals(self) -> np.ndarray:
        """The marginal probability of label 1 for each item."""
        next_backward = np.append(self._backward[1:], 1)[: len(self._odds)]
        switch_weights = self._switch[1:]
        odds = (
            self._forward
            * (next_backward + switch_weights)
            / (next_backward * switch_weights + 1)
        )
        return odds / (1 + odds)

    @cached_property
    def log_partition(self) -> float:
        """The log partition function, summed over all sequences."""
        return float(np.log1p(self._forward * self._switch[1:]).sum())

    @cached_property
    def expected_switches(self) -> float:
        """The expected number of label changes, summed over all sequences."""
        forward = self._forward[:-1]
        backward = self._backward[1:]
        switch_mass = self._switch[1:-1] * (forward + backward)
        return float(
            (switch_mass / (switch_mass + 1 + forward * backward))[
                _same_sequence_mask(self._offsets)
            ].sum()
        )

    @cached_property
    def _backward(self) -> np.ndarray:
        return _propagate_messages(self._odds[::-1], self._switch[:0:-1])[::-1]


def fit(
    score_fn: Callable[[np.ndarray], np.ndarray],
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    labels: np.ndarray,
    offsets: np.ndarray,
    penalties: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Fit the weights and switch cost by maximum likelihood with per-parameter L2 penalties.

    ``score_fn`` multiplies the feature matrix by a weight vector, and ``gradient_fn`` multiplies
    its transpose by a vector with one value per item.
    """
    num_switches = np.count_nonzero(
        (labels[1:] != labels[:-1])[_same_sequence_mask(offsets)]
    )
    penalties = np.append(penalties, 1.0)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        scores = np.clip(score_fn(params[:-1]), -CERTAIN_LOG_ODDS, CERTAIN_LOG_ODDS)
        switch_cost = params[-1]
        posterior = Posterior(scores, offsets, switch_cost)
        loss = (
            posterior.log_partition - scores[labels].sum() + switch_cost * num_switches
        )
        gradient = np.append(
            gradient_fn(posterior.marginals - labels),
            num_switches - posterior.expected_switches,
        )
        return loss + (penalties * params) @ params / 2, gradient + penalties * params

    best_params = minimize(objective, np.zeros(len(penalties)))
    return best_params[:-1], float(best_params[-1])


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit logistic regression as a CRF over sequences of length one."""
    offsets = np.arange(len(labels) + 1)
    penalties = np.full(features.shape[1], penalty)
    return fit(features.dot, features.T.dot, labels, offsets, penalties)[0]


def sigmoid(scores: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 1 / (1 + np.exp(-np.clip(scores, -CERTAIN_LOG_ODDS, CERTAIN_LOG_ODDS)))


def minimize(
    objective: Objective, params: np.ndarray, tolerance: float = 1e-5
) -> np.ndarray:
    """Run L-BFGS with backtracking until the relative loss improvement is at most ``tolerance``."""
    history: list[tuple[np.ndarray, np.ndarray]] = []
    loss, gradient = objective(params)
    while gradient.any():
        direction = -_quasi_newton_step(gradient, history)
        while (trial := objective(params + direction))[0] > loss + 1e-4 * (
            gradient @ direction
        ):
            direction /= 2
        improvement = loss - trial[0]
        grad_delta = trial[1] - gradient
        params, (loss, gradient) = params + direction, trial
        if improvement <= tolerance * max(loss, 1):
            break
        if direction @ grad_delta > 0:
            history = [*history[-9:], (direction, grad_delta)]
    return params


def _quasi_newton_step(gradient: np.ndarray, history: list) -> np.ndarray:
    if not history:
        return gradient / np.linalg.norm(gradient)
    step, alphas = gradient.copy(), []
    for param_delta, grad_delta in reversed(history):
        alphas.append((param_delta @ step) / (param_delta @ grad_delta))
        step -= alphas[-1] * grad_delta
    param_delta, grad_delta = history[-1]
    step *= (param_delta @ grad_delta) / (grad_delta @ grad_delta)
    for (param_delta, grad_delta), alpha in zip(history, reversed(alphas)):
        step += (alpha - (grad_delta @ step) / (param_delta @ grad_delta)) * param_delta
    return step


def _same_sequence_mask(offsets: np.ndarray) -> np.ndarray:
    """Return whether each pair of adjacent items belongs to the same sequence."""
    return np.diff(ragged.offsets_to_row_indices(offsets)) == 0


def _propagate_messages(odds: np.ndarray, switch_weights: np.ndarray) -> np.ndarray:
    """Solve ``x[t] = odds[t] * (x[t-1] + switch_weights[t]) / (switch_weights[t] * x[t-1] + 1)``."""
    return _solve_recurrence(odds, odds * switch_weights, switch_weights)


def _solve_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Solve ``x[t] = (a[t] * x[t-1] + b[t]) / (c[t] * x[t-1] + 1)``, starting from 0.

    Two consecutive steps compose into one of the same form, which allows a prefix scan by recursive
    halving. This takes O(n) work in O(log n) array operations, regardless of sequence lengths.
    """
    x = b.copy()
    if len(x) > 1:
        a1 = a[:-1:2]
        b1 = b[:-1:2]
        c1 = c[:-1:2]
        a2 = a[1::2]
        b2 = b[1::2]
        c2 = c[1::2]
        scale = 1 / (c2 * b1 + 1)
        composed = (
            (a2 * a1 + b2 * c1) * scale,
            (a2 * b1 + b2) * scale,
            (c2 * a1 + c1) * scale,
        )
        x[1::2] = _solve_recurrence(*composed)
        x_prev = x[1:-1:2]
        x[2::2] = (a[2::2] * x_prev + b[2::2]) / (c[2::2] * x_prev + 1)
    return x
