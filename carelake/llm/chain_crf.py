"""A linear-chain conditional random field with two tags, inside and outside a span.

A tag sequence's score is the sum of the feature weights of its inside tokens, plus the transition weight ``bond`` for
each adjacent pair of inside tokens. With two tags, this can represent any transition matrix.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

FEATURE_SLOTS = 1 << 20
_LARGEST_LOGIT = 30.0
_MIN_STEPS = 200


@dataclass(frozen=True)
class TokenSequences:
    """Concatenated token sequences. ``features`` holds feature indices, with shape (feature types, tokens)."""

    features: np.ndarray
    bounds: np.ndarray

    @property
    def continues(self) -> np.ndarray:
        """Boolean mask of the tokens that have a predecessor in the same sequence."""
        mask = np.ones(self.features.shape[1] + 1, bool)
        mask[self.bounds] = False
        return mask[:-1]


@dataclass
class ChainCrf:
    weights: np.ndarray
    bias: float
    bond: float

    @classmethod
    def fit(
        cls,
        batches: Sequence[tuple[TokenSequences, np.ndarray]],
        epochs: int = 3,
        learning_rate: float = 0.5,
    ) -> ChainCrf:
        """Maximise the likelihood of the tags (True for inside a span) with one AdaGrad step per batch.

        Small datasets get extra epochs to reach ``_MIN_STEPS``. If no token is inside a span, the model predicts none.
        """
        num_inside = sum(int(tags.sum()) for _, tags in batches)
        num_tokens = sum(len(tags) for _, tags in batches)
        if not num_inside:
            return cls(np.zeros(FEATURE_SLOTS, np.float32), -_LARGEST_LOGIT, 0.0)
        model = cls(
            np.zeros(FEATURE_SLOTS, np.float32),
            float(np.log(num_inside / (num_tokens - num_inside + 1))),
            0.0,
        )
        grad_sq_sum = np.full(FEATURE_SLOTS, 0.1)
        shared_grad_sq_sum = np.ones(2)
        for step in range(max(epochs * len(batches), _MIN_STEPS)):
            sequences, tags = batches[step % len(batches)]
            token_probs, pair_probs = model.marginals(sequences)
            residuals = tags - token_probs
            grad = np.bincount(
                sequences.features.ravel(),
                np.tile(residuals, len(sequences.features)),
                FEATURE_SLOTS,
            )
            active_slots = np.flatnonzero(grad != 0)
            grad_sq_sum[active_slots] += grad[active_slots] ** 2
            model.weights[active_slots] += (
                learning_rate * grad[active_slots] / np.sqrt(grad_sq_sum[active_slots])
            )

            shared_grad = np.array(
                [
                    residuals.sum(),
                    np.sum(tags & np.roll(tags, 1) & sequences.continues)
                    - pair_probs.sum(),
                ]
            )
            shared_grad_sq_sum += shared_grad**2
            model.bias, model.bond = [
                model.bias,
                model.bond,
            ] + learning_rate * shared_grad / np.sqrt(shared_grad_sq_sum)
        return model

    def marginals(self, sequences: TokenSequences) -> tuple[np.ndarray, np.ndarray]:
        """Run forward-backward and return, per token, P(inside) and P(it and its predecessor are both inside)."""
        logits = (
            self.weights[sequences.features].sum(axis=0, dtype=np.float64) + self.bias
        )
        odds = np.exp(np.clip(logits, -_LARGEST_LOGIT, _LARGEST_LOGIT))
        has_prev = sequences.continues
        transition_in = np.where(has_prev, np.exp(self.bond), 1.0)
        transition_out = np.roll(transition_in, -1)
        forward = _scan(odds, odds * transition_in, np.ones_like(odds))
        backward = _scan(odds[::-1], (odds * transition_out)[::-1], np.ones_like(odds))[
            ::-1
        ]
        marginal_odds = forward * backward / odds
        token_probs = marginal_odds / (1 + marginal_odds)
        prev_odds = np.roll(forward, 1) * transition_in * has_prev
        return token_probs, token_probs * prev_odds / (1 + prev_odds)


def _scan(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Solve ``x[i] = (a[i] + b[i] * x[i-1]) / (1 + c[i] * x[i-1])`` from ``x[-1] = 0``: the forward pass in odds space.

    Two steps compose into one of the same form, so a recursive pairwise scan replaces a per-token loop.
    """
    if len(a) <= 1:
        return a
    (a1, b1, c1), (a2, b2, c2) = (
        [values[offset : len(a) // 2 * 2 : 2] for values in (a, b, c)]
        for offset in (0, 1)
    )
    scale = 1 / (1 + c2 * a1)
    x = np.empty_like(a)
    x[0] = a[0]
    x[1::2] = _scan(
        (a2 + b2 * a1) * scale, (a2 * c1 + b2 * b1) * scale, (c1 + c2 * b1) * scale
    )
    x[2::2] = (a[2::2] + b[2::2] * x[1:-1:2]) / (1 + c[2::2] * x[1:-1:2])
    return x
