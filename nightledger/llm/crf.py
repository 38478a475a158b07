"""A linear-chain conditional random field with binary labels (Lafferty, McCallum and Pereira)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import repeat
from typing import NamedTuple

import numpy as np

from nightledger.llm.arrays import lengths_to_offsets, owners


class CrfSequence(NamedTuple):
    """The feature names and the incoming transition type at each position of a sequence."""

    features: Sequence[Sequence[str]]
    steps: Sequence[int]


@dataclass(frozen=True)
class CrfModel:
    """Feature weights for the positive label, and ``transitions[transition type][previous label][label]`` scores."""

    weights: Mapping[str, float]
    transitions: Sequence[Sequence[Sequence[float]]]

    def decode(self, sequence: CrfSequence) -> list[bool]:
        """Return the highest-scoring labels by Viterbi decoding. The label before the first position is negative."""
        neg_score = 0.0
        pos_score = float("-inf")
        backpointers = []
        for features, transition_type in zip(*sequence):
            (neg_to_neg, neg_to_pos), (pos_to_neg, pos_to_pos) = self.transitions[
                transition_type
            ]
            backpointers.append(
                (
                    pos_score + pos_to_neg > neg_score + neg_to_neg,
                    pos_score + pos_to_pos > neg_score + neg_to_pos,
                )
            )
            emission = sum(map(self.weights.get, features, repeat(0.0)))
            neg_score, pos_score = (
                max(neg_score + neg_to_neg, pos_score + pos_to_neg),
                max(neg_score + neg_to_pos, pos_score + pos_to_pos) + emission,
            )
        labels = [pos_score > neg_score]
        for prev_labels in reversed(backpointers):
            labels.append(prev_labels[labels[-1]])
        return labels[-2::-1] if backpointers else []


def fit_crf(
    sequences: Sequence[CrfSequence],
    labels: Sequence[Sequence[bool]],
    step_kinds: int,
    l2_penalty: float = 0.3,
    max_iter: int = 150,
) -> CrfModel:
    """Maximise the conditional log-likelihood, minus ``l2_penalty`` times half the squared weights, with Adam."""
    position_features = [
        features for sequence in sequences for features in sequence.features
    ]
    feature_names = sorted(
        {name for features in position_features for name in features}
    )
    feature_index = {name: i for i, name in enumerate(feature_names)}
    feature_ids = np.array(
        [
            feature_index[name]
            for features in position_features
            for name in sorted(features)
        ],
        int,
    )
    position_ids = owners(
        np.array([len(features) for features in position_features], int)
    )
    transition_types = np.array(
        [kind for sequence in sequences for kind in sequence.steps], int
    )
    lengths = np.array([len(sequence.steps) for sequence in sequences], int)

    observed = np.zeros((len(transition_types), 2, 2))
    for i, (prev_label, label) in enumerate(
        pair for seq_labels in labels for pair in zip([False, *seq_labels], seq_labels)
    ):
        observed[i, int(prev_label), int(label)] = 1

    parameters, first_moment, second_moment = (
        np.zeros(len(feature_names) + 4 * step_kinds) for _ in range(3)
    )
    weights = parameters[: len(feature_names)]
    transitions = parameters[len(feature_names) :].reshape(step_kinds, 2, 2)
    for iteration in range(max_iter):
        scores = transitions[transition_types]
        scores[:, :, 1] += np.bincount(
            position_ids, weights[feature_ids], len(transition_types)
        )[:, None]
        residuals = compute_pairwise_marginals(scores, lengths) - observed
        weight_grads = np.bincount(
            feature_ids,
            residuals[:, :, 1].sum(axis=1)[position_ids],
            len(feature_names),
        )
        transition_grads = [
            residuals[transition_types == kind].sum(axis=0).ravel()
            for kind in range(step_kinds)
        ]
        gradient = (
            np.concatenate([weight_grads, *transition_grads]) + l2_penalty * parameters
        )
        first_moment += 0.2 * (gradient - first_moment)
        second_moment += 0.1 * (gradient**2 - second_moment)
        parameters -= (
            0.3
            * (1 - iteration / max_iter)
            * first_moment
            / (np.sqrt(second_moment) + 1e-8)
        )
    return CrfModel(dict(zip(feature_names, weights.tolist())), transitions.tolist())


def compute_pairwise_marginals(scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute ``[position, previous label, label]`` marginals for concatenated sequences by forward-backward."""
    potentials = np.exp(scores - scores.max(axis=(1, 2), keepdims=True))
    # Vectorised across sequences: each entry of ``indices_by_step`` holds the positions at one time step,
    # for all sequences long enough to reach it.
    starts = lengths_to_offsets(lengths)[:-1]
    indices_by_step = [
        starts[lengths > step] + step for step in range(1, lengths.max(initial=0))
    ]

    forward = np.tile([1.0, 0.0], (len(scores), 1))
    backward = np.ones((len(scores), 2))
    for indices in indices_by_step:
        forward[indices] = _normalise_rows(
            np.einsum("pa,pab->pb", forward[indices - 1], potentials[indices - 1])
        )
    for indices in reversed(indices_by_step):
        backward[indices - 1] = _normalise_rows(
            np.einsum("pab,pb->pa", potentials[indices], backward[indices])
        )
    joint = forward[:, :, None] * potentials * backward[:, None, :]
    return joint / joint.sum(axis=(1, 2), keepdims=True)


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)
