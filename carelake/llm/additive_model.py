"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The log-odds are a sum of lookup tables: one per binned feature, and one with coarser bins per selected feature pair.
Cyclic gradient boosting updates each table with a shallow tree fitted to its gradient histogram.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np

_BINS, _PAIR_BINS = 256, 16
_TREE_DEPTH = 2
_LEAF_PENALTY = 1.0


@dataclass(frozen=True)
class Term:
    """The per-bin log-odds contribution of one feature or feature pair."""

    features: tuple[int, ...]
    table: np.ndarray

    @classmethod
    def flat(cls, *features: int) -> Term:
        return cls(
            features,
            np.zeros([_BINS] if len(features) == 1 else [_PAIR_BINS, _PAIR_BINS]),
        )

    def cells(self, bins: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        return np.ravel_multi_index(
            bins[list(self.features)] // (_BINS // len(self.table)), self.table.shape
        )


@dataclass(frozen=True)
class AdditiveModel:
    cuts: list[np.ndarray]
    intercept: float
    terms: list[Term]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        num_rounds: int = 40,
        pairs: int = 8,
        learning_rate: float = 0.1,
    ) -> AdditiveModel:
        """Fit the model to rows of ``features`` and 0/1 labels. Empty input gives a model that always predicts 0.5."""
        if not len(labels):
            return cls([], 0.0, [])
        bin_edges = [
            np.quantile(values, np.arange(1, _BINS) / _BINS, method="midpoint")
            for values in features.T
        ]
        bins = _bin_features(bin_edges, features)
        intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        logits = np.full(len(labels), intercept)

        def boost(terms: list[Term]) -> list[Term]:
            cell_indices = [term.cells(bins) for term in terms]
            for term, indices in (
                list(zip(terms, cell_indices, strict=True)) * num_rounds
            ):
                update = learning_rate * _fit_tree(
                    *_build_histograms(term, indices, labels, sigmoid(logits)),
                    _TREE_DEPTH,
                )
                term.table[...] += update
                logits[...] += update.ravel()[indices]
            return terms

        main_effects = boost([Term.flat(feature) for feature in range(len(bin_edges))])
        probs = sigmoid(logits)

        def score_interaction(term: Term) -> float:
            """Return the gain from fitting one tree on this pair to the main-effect residuals."""
            gradients, hessians = _build_histograms(
                term, term.cells(bins), labels, probs
            )
            return float(
                np.sum(gradients * _fit_tree(gradients, hessians, _TREE_DEPTH))
            )

        ranked_pairs = sorted(
            (Term.flat(*pair) for pair in combinations(range(len(bin_edges)), 2)),
            key=score_interaction,
            reverse=True,
        )
        return cls(bin_edges, intercept, main_effects + boost(ranked_pairs[:pairs]))

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        bins = _bin_features(self.cuts, features)
        logits = np.full(len(features), self.intercept)
        for term in self.terms:
            logits += term.table.ravel()[term.cells(bins)]
        return sigmoid(logits)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _bin_features(bin_edges: list[np.ndarray], features: np.ndarray) -> np.ndarray:
    return np.array(
        [
            np.searchsorted(edges, features[:, index])
            for index, edges in enumerate(bin_edges)
        ]
    )


def _build_histograms(
    term: Term, cell_indices: np.ndarray, labels: np.ndarray, probs: np.ndarray
) -> list[np.ndarray]:
    """Sum the gradient and negated Hessian of the log-likelihood for each cell of the term's table."""
    derivatives = (labels - probs, probs * (1 - probs))
    return [
        np.bincount(cell_indices, values, term.table.size).reshape(term.table.shape)
        for values in derivatives
    ]


def _fit_tree(gradients: np.ndarray, hessians: np.ndarray, depth: int) -> np.ndarray:
    """Fit a greedy tree with Newton-step leaf values and return its prediction for each cell."""
    total_grad = gradients.sum()
    total_hess = hessians.sum()
    best_gain = total_grad**2 / (total_hess + _LEAF_PENALTY)
    best_split = None
    for axis in range(gradients.ndim if depth else 0):
        other_axes = tuple(other for other in range(gradients.ndim) if other != axis)
        left_grad, left_hess = (
            np.cumsum(values.sum(axis=other_axes))[:-1]
            for values in (gradients, hessians)
        )
        gains = left_grad**2 / (left_hess + _LEAF_PENALTY) + (
            total_grad - left_grad
        ) ** 2 / (total_hess - left_hess + _LEAF_PENALTY)
        if gains.max(initial=0) > best_gain:
            best_gain = gains.max()
            best_split = (axis, gains.argmax() + 1)
    if best_split is None:
        return np.full(gradients.shape, total_grad / (total_hess + _LEAF_PENALTY))
    axis, split_index = best_split
    children = zip(
        np.split(gradients, [split_index], axis),
        np.split(hessians, [split_index], axis),
        strict=True,
    )
    return np.concatenate([_fit_tree(*child, depth - 1) for child in children], axis)
