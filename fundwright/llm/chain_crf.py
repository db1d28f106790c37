"""A linear-chain conditional random field (CRF) with two tags, over concatenated sequences.

A token's emission score for tag 1 is the sum of its feature weights. Forward-backward is a
cumulative product of 2 x 2 matrices, computed with a pairwise prefix scan. This takes linear work
and a logarithmic number of array operations, whether for many short sequences or one very long one.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np

# Regularize transitions far less than features so that neutral tokens get near-zero probability.
TRANSITION_PENALTY = 0.01
# Clip scores at this magnitude; larger values do not change probabilities at double precision.
MAX_EVIDENCE = 100
LBFGS_HISTORY_SIZE = 10


@dataclass(frozen=True)
class ChainCrf:
    """A CRF with `weights` indexed by feature ID and two `transitions`, from tags 0 and 1 to tag 1.

    Each sequence is implicitly padded with tag 0 on both sides. Transitions to tag 0 can then have
    zero weight, and a span gets the same score in the middle of a text as at either end.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, is_first: np.ndarray) -> np.ndarray:
        """Return the marginal probability of tag 1 at each token, given its whole sequence.

        `features` has one column of feature IDs per token, with -1 for an absent feature.
        """
        if not len(is_first):
            return np.empty(0)
        forward, backward = _forward_backward(self.steps(features, is_first))
        joint = forward * backward
        return joint[1] / joint.sum(axis=0)

    def marginals_in_parts(self, chunks: Sequence[np.ndarray]) -> Iterator[np.ndarray]:
        """Yield exact marginals for one long sequence, given chunks of its `evidence` scores.

        Only the forward and backward messages pass between chunks, so working memory is limited to
        one chunk.
        """

        def get_potentials(emissions: np.ndarray) -> np.ndarray:
            return self._potentials(emissions, np.zeros(len(emissions), bool))

        alpha, betas = np.array([1.0, 0.0]), [np.ones(2)]
        for emissions in chunks[:0:-1]:
            betas.append(
                _propagate_messages(
                    betas[-1], _reverse_steps(get_potentials(emissions))
                )[:, -1].copy()
            )
        for potentials, beta in zip(map(get_potentials, chunks), reversed(betas)):
            forward = _propagate_messages(alpha, potentials)
            joint = (
                forward * _propagate_messages(beta, _reverse_steps(potentials))[:, ::-1]
            )[:, 1:]
            yield joint[1] / joint.sum(axis=0)
            alpha = forward[:, -1]

    def evidence(self, features: np.ndarray) -> np.ndarray:
        """Return each token's emission score, the sum of its feature weights."""
        return np.append(self.weights, 0)[features].sum(axis=0)

    def steps(self, features: np.ndarray, is_first: np.ndarray) -> np.ndarray:
        """Return the potentials `[previous tag, tag, token]`. First tokens ignore the previous tag."""
        return self._potentials(self.evidence(features), is_first)

    def _potentials(self, emissions: np.ndarray, is_first: np.ndarray) -> np.ndarray:
        transition_scores = np.where(
            is_first, self.transitions[0], self.transitions[:, None]
        )
        potentials = np.ones((2, 2, len(is_first)))
        potentials[:, 1] = np.exp(
            (transition_scores + emissions).clip(-MAX_EVIDENCE, MAX_EVIDENCE)
        )
        return potentials


def fit_chain_crf(
    features: np.ndarray,
    num_features: int,
    is_first: np.ndarray,
    tags: np.ndarray,
    sample_weights: np.ndarray,
    l2_penalty: float,
) -> ChainCrf:
    """Fit a CRF by maximizing the L2-regularized log-likelihood of `tags`.

    The feature regularization term is `l2_penalty` times half the sum of squared weights.
    `sample_weights` holds, for each token, the number of times its sequence occurs.
    """
    penalties = np.concatenate(
        (np.full(num_features, l2_penalty), np.full(2, TRANSITION_PENALTY))
    )
    observed = np.zeros((2, 2, len(tags)))
    observed[np.roll(tags, 1), tags, np.arange(len(tags))] = 1

    def build_model(params: np.ndarray) -> ChainCrf:
        return ChainCrf(params[:num_features], params[num_features:])

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        potentials = build_model(params).steps(features, is_first)
        forward, backward = _forward_backward(potentials)
        forward_scores = np.roll(forward, 1, axis=1)[:, None] * potentials
        token_nll = np.log(
            forward_scores.sum(axis=(0, 1)) / (potentials * observed).sum(axis=(0, 1))
        )
        pair_scores = forward_scores * backward
        residuals = (
            pair_scores / pair_scores.sum(axis=(0, 1)) - observed
        ) * sample_weights
        token_grad = residuals[:, 1].sum(axis=0)
        feature_grad = sum(
            np.bincount(row + 1, token_grad, num_features + 1)[1:] for row in features
        )
        self_transition_grad = residuals[1, 1, ~is_first].sum()
        gradient = np.append(
            feature_grad,
            (token_grad.sum() - self_transition_grad, self_transition_grad),
        )
        loss = (token_nll * sample_weights).sum() + (penalties * params**2).sum() / 2
        return loss, gradient + penalties * params

    return build_model(_minimize_lbfgs(loss_and_gradient, np.zeros(num_features + 2)))


def _forward_backward(potentials: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the forward and backward messages of every token, each normalized to sum to 1."""
    reversed_potentials = np.concatenate(
        (np.ones((2, 2, 1)), potentials.swapaxes(0, 1)[..., :0:-1]), axis=2
    )
    return (
        _cumulative_products(potentials),
        _cumulative_products(reversed_potentials)[:, ::-1],
    )


def _propagate_messages(initial: np.ndarray, potentials: np.ndarray) -> np.ndarray:
    """Return the `initial` message followed by the propagated message after each step."""
    return _cumulative_products(
        np.concatenate((np.tile(initial, (2, 1))[..., None], potentials), axis=2)
    )


def _reverse_steps(potentials: np.ndarray) -> np.ndarray:
    return potentials.swapaxes(0, 1)[..., ::-1]


def _cumulative_products(matrices: np.ndarray) -> np.ndarray:
    """Return the normalized first row of each prefix product of `matrices`."""
    count = matrices.shape[2]
    rows = np.empty((2, count))
    rows[:, 0] = matrices[0, :, 0]
    if count > 1:
        left = matrices[..., : count - 1 : 2]
        right = matrices[..., 1::2]
        following = matrices[..., 2::2]
        pair_products = left[:, :1] * right[:1] + left[:, 1:] * right[1:]
        rows[:, 1::2] = _cumulative_products(
            pair_products / pair_products.sum(axis=(0, 1))
        )
        prefixes = rows[:, 1 : count - 1 : 2]
        rows[:, 2::2] = prefixes[0] * following[0] + prefixes[1] * following[1]
    return rows / rows.sum(axis=0)


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    tolerance: float = 1e-4,
) -> np.ndarray:
    """Minimize a convex loss with L-BFGS.

    Stop when the relative improvement over the history window, or the largest absolute gradient
    component, is at most `tolerance`.
    """
    loss, gradient = objective(params)
    history = deque(maxlen=LBFGS_HISTORY_SIZE)
    losses = deque([np.inf], LBFGS_HISTORY_SIZE)
    while losses[0] - loss > tolerance * loss and np.abs(gradient).max() > tolerance:
        step = -_apply_inverse_hessian(gradient, history)
        while not (trial := objective(params + step))[0] <= loss + 1e-4 * (
            gradient @ step
        ):
            step /= 2
        if (grad_diff := trial[1] - gradient) @ step > 0:
            history.append((step, grad_diff))
        params, (loss, gradient) = params + step, trial
        losses.append(loss)
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / np.linalg.norm(gradient)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append((step @ direction) / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - (grad_diff @ direction) / (step @ grad_diff)) * step
    return direction
