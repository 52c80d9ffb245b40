"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004).

A path splits a token sequence into labelled segments. Label 0 marks single tokens outside any
entity; the other labels apply to candidate segments, which are scored with span-level features.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np


class Lattice(NamedTuple):
    """Candidate segments of a token sequence, sorted by ``ends``, each with a row of feature indices."""

    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray

    def by_end(self) -> list[slice]:
        """Return, for each token, the slice of candidates that end at it."""
        bounds = np.searchsorted(
            self.ends, np.arange(self.ends[-1] + 1), "right"
        ).tolist()
        return list(map(slice, bounds, bounds[1:]))


@dataclass(frozen=True)
class SemiCrf:
    """Model parameters: entity ``weights[feature, label - 1]`` and label ``transitions[label, next label]``."""

    weights: np.ndarray
    transitions: np.ndarray

    def _scores(self, lattice: Lattice) -> np.ndarray:
        return sum(self.weights[column] for column in lattice.features.T)

    @cached_property
    def _best_neighbours(self) -> np.ndarray:
        """Per-label upper bound on the score gain from transitions into and out of an entity, relative to label 0."""
        transitions = self.transitions
        return (transitions[:, 1:] - transitions[:, :1]).max(axis=0) + (
            transitions[1:] - transitions[:1]
        ).max(axis=1)

    def contenders(self, lattice: Lattice) -> np.ndarray:
        """Return the indices of candidates that may be on a best path. The rest always score higher as label 0."""
        upper_bounds = (
            self.weights.take(lattice.features.T, axis=0).sum(axis=0)
            + self._best_neighbours
        ).max(axis=1)
        return (
            upper_bounds >= (lattice.ends - lattice.starts - 1) * self.transitions[0, 0]
        ).nonzero()[0]

    def _forward(
        self, lattice: Lattice, scores: np.ndarray, combine: np.ufunc
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return forward scores by position and label, for paths that end that label there and that start it next."""
        end_scores = np.full((lattice.ends[-1] + 1, len(self.transitions)), -np.inf)
        start_scores = end_scores.copy()
        end_scores[0, 0], start_scores[0] = 0, self.transitions[0]
        for end, candidates in enumerate(lattice.by_end(), 1):
            end_scores[end, 0] = start_scores[end - 1, 0]
            end_scores[end, 1:] = combine.reduce(
                start_scores[lattice.starts[candidates], 1:] + scores[candidates],
                initial=-np.inf,
            )
            start_scores[end] = combine.reduce(
                end_scores[end, :, None] + self.transitions
            )
        return end_scores, start_scores

    def best_entities(self, lattice: Lattice) -> list[tuple[int, int]]:
        """Return the (candidate, label) pairs on the Viterbi path, decoding boundaries and labels jointly."""
        scores = self._scores(lattice)
        by_end = lattice.by_end()
        end_scores, start_scores = self._forward(lattice, scores, np.maximum)
        entities, position, label = [], len(by_end), 0
        while position:
            label = int(np.argmax(end_scores[position] + self.transitions[:, label]))
            position -= 1
            if label:
                candidates = by_end[position]
                best = candidates.start + int(
                    np.argmax(
                        start_scores[lattice.starts[candidates], label]
                        + scores[candidates, label - 1]
                    )
                )
                entities.append((best, label))
                position = lattice.starts[best]
        return entities[::-1]

    def expected_counts(self, lattice: Lattice) -> tuple[np.ndarray, np.ndarray]:
        """Return the expected counts of each (candidate, label) pair and each label transition over all paths.

        Probability mass is propagated backward from the end and split at each step in proportion to the forward sums.
        """
        scores = self._scores(lattice)
        end_scores, start_scores = self._forward(lattice, scores, np.logaddexp)
        entity_counts = np.zeros_like(scores)
        transition_counts = np.zeros_like(self.transitions)
        start_probs = np.zeros_like(start_scores)
        start_probs[-1, 0] = 1
        for end, candidates in reversed(list(enumerate(lattice.by_end(), 1))):
            transition_probs = (
                np.exp(end_scores[end, :, None] + self.transitions - start_scores[end])
                * start_probs[end]
            )
            end_probs = transition_probs.sum(axis=1)
            starts = lattice.starts[candidates]
            transition_counts += transition_probs
            entity_counts[candidates] = (
                np.exp(
                    start_scores[starts, 1:] + scores[candidates] - end_scores[end, 1:]
                )
                * end_probs[1:]
            )
            start_probs[starts, 1:] += entity_counts[candidates]
            start_probs[end - 1, 0] += end_probs[0]
        transition_counts[0] += start_probs[0]
        return entity_counts, transition_counts


def fit(
    examples: Sequence[tuple[Lattice, list[tuple[int, int]]]],
    n_features: int,
    n_labels: int,
    epochs: int = 3,
    learning_rate: float = 0.3,
    weight_decay: float = 1e-3,
) -> SemiCrf:
    """Maximise the likelihood of each lattice's (candidate, label) pairs with AdaGrad, shuffling with a fixed seed."""
    model = SemiCrf(
        np.zeros((n_features, n_labels - 1)), np.zeros((n_labels, n_labels))
    )
    squared_grads = SemiCrf(
        np.full_like(model.weights, 1e-2), np.full_like(model.transitions, 1e-2)
    )
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        for example_index in rng.permutation(len(examples)):
            lattice, gold_entities = examples[example_index]
            entity_grad, transition_grad = model.expected_counts(lattice)
            labels, position = [0], 0
            for candidate, label in gold_entities:
                entity_grad[candidate, label - 1] -= 1
                labels += [0] * (lattice.starts[candidate] - position) + [label]
                position = lattice.ends[candidate]
            labels += [0] * (lattice.ends[-1] - position + 1)
            np.subtract.at(transition_grad, (labels[:-1], labels[1:]), 1)

            active_features, inverse = np.unique(lattice.features, return_inverse=True)
            weight_grad = weight_decay * model.weights[active_features]
            np.add.at(
                weight_grad,
                inverse.reshape(lattice.features.shape),
                entity_grad[:, None],
            )
            squared_grads.weights[active_features] += weight_grad**2
            squared_grads.transitions[:] += transition_grad**2
            model.weights[active_features] -= (
                learning_rate
                * weight_grad
                / np.sqrt(squared_grads.weights[active_features])
            )
            model.transitions[:] -= (
                learning_rate * transition_grad / np.sqrt(squared_grads.transitions)
            )
    return model
