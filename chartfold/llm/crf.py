"""Linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) for span tagging."""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

OUTSIDE, BEGIN, INSIDE = TAGS = range(3)
IMPOSSIBLE_SCORE = -1e4

_TOKENS_PER_SEQUENCE = 48
_SEQUENCES_PER_BATCH = 96
_LEARNING_RATE = 0.5
# Initial AdaGrad accumulator value. Keeps updates small for features seen only once.
_DAMPING = 4.0


@dataclass(frozen=True)
class LinearChainCRF:
    """Linear-chain CRF over BIO tags.

    ``weights[feature]`` holds the emission weights for BEGIN and INSIDE. ``transitions[a, b]`` is
    the transition score from tag a to tag b.
    """

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls, features: np.ndarray, tags: np.ndarray, feature_count: int, epochs: int = 6
    ) -> LinearChainCRF:
        """Maximise the conditional likelihood of ``tags`` with AdaGrad.

        ``features[token]`` lists a token's feature indices. The input is split into fixed-length
        sequences, each conditioned on the ground-truth tag that precedes it.
        """
        weights = np.zeros((feature_count, len(TAGS) - 1))
        transitions = np.zeros((len(TAGS), len(TAGS)))
        weight_accum, transition_accum = (
            np.full_like(x, _DAMPING) for x in (weights, transitions)
        )
        sequences = np.arange(len(tags) - len(tags) % _TOKENS_PER_SEQUENCE)
        sequences = sequences.reshape(-1, _TOKENS_PER_SEQUENCE)
        prev_tags = np.append(OUTSIDE, tags)
        rng = np.random.default_rng(0)

        for _ in range(epochs):
            rng.shuffle(sequences)
            for start in range(0, len(sequences), _SEQUENCES_PER_BATCH):
                positions = sequences[start : start + _SEQUENCES_PER_BATCH].T
                batch_features = features[positions]
                scores = _add_outside_scores(weights[batch_features].sum(axis=2))
                marginals, gradient = compute_marginals(
                    scores, transitions, prev_tags[positions[0]]
                )
                np.subtract.at(gradient, (prev_tags[positions], tags[positions]), 1)
                transition_accum += gradient**2
                transitions -= _LEARNING_RATE * gradient / np.sqrt(transition_accum)

                errors = marginals - np.eye(len(TAGS))[tags[positions]]
                feature_ids, inverse = np.unique(
                    batch_features.ravel(), return_inverse=True
                )
                for tag in (BEGIN, INSIDE):
                    gradient = np.bincount(
                        inverse, np.repeat(errors[..., tag], batch_features.shape[2])
                    )
                    weight_accum[feature_ids, tag - 1] += gradient**2
                    weights[feature_ids, tag - 1] -= (
                        _LEARNING_RATE
                        * gradient
                        / np.sqrt(weight_accum[feature_ids, tag - 1])
                    )
        return cls(weights.astype(np.float32), transitions.astype(np.float32))

    def scores(self, templates: Iterable[np.ndarray]) -> np.ndarray:
        """Return emission scores by token and tag. Templates hold one feature index per token."""
        return _add_outside_scores(
            sum(self.weights.take(features, axis=0) for features in templates)
        )


def compute_marginals(
    scores: np.ndarray, transitions: np.ndarray, prev_tags: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute tag marginals and expected transition counts with the forward-backward algorithm.

    ``scores`` has shape (position, sequence, tag). ``prev_tags`` holds the tag preceding each
    sequence.
    """
    potentials = np.exp(scores - scores.max(axis=2, keepdims=True))
    exp_transitions = np.exp(transitions)
    forward = [np.eye(len(TAGS))[prev_tags]]
    for potential in potentials:
        predicted = forward[-1] @ exp_transitions
        potential /= (predicted * potential).sum(axis=1, keepdims=True)
        forward.append(predicted * potential)

    marginals = np.empty_like(scores)
    counts = np.zeros_like(exp_transitions)
    backward = 1.0
    for position in reversed(range(len(scores))):
        marginals[position] = forward[position + 1] * backward
        weighted_backward = potentials[position] * backward
        counts += forward[position].T @ weighted_backward
        backward = weighted_backward @ exp_transitions.T
    return marginals, counts * exp_transitions


def viterbi(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the exact best tag sequence for ``scores[token, tag]``, given a preceding OUTSIDE.

    The sequence is split into blocks, and decoding is vectorized across them. The first pass finds
    each block's best score for every pair of boundary tags, a short Viterbi run over the blocks
    selects those tags, and the second pass recovers the path within each block.
    """
    num_tokens = len(scores)
    block_size = math.isqrt(len(scores)) + 1
    # Subtracting a constant does not change the best path, and keeps sums small for precision.
    transitions = transitions - transitions[OUTSIDE, OUTSIDE]
    log_one_hot = np.where(np.eye(len(TAGS)), 0, -np.inf).astype(scores.dtype)
    padded = np.concatenate(
        [
            np.tile(log_one_hot[OUTSIDE], (block_size * block_size - num_tokens, 1)),
            scores,
        ]
    )
    step_scores = np.ascontiguousarray(
        padded.reshape(block_size, block_size, -1).transpose(1, 2, 0)
    )

    def advance(prev_scores: np.ndarray, emissions: np.ndarray) -> np.ndarray:
        return (prev_scores[..., None, :] + transitions[:, :, None]).max(
            axis=-3
        ) + emissions

    block_scores = log_one_hot[:, :, None]
    for emissions in step_scores:
        block_scores = advance(block_scores, emissions)
    boundary_tags = _decode_boundary_tags(
        block_scores.transpose(2, 0, 1), log_one_hot[OUTSIDE]
    )

    trellis = [log_one_hot[:, boundary_tags[:-1]]]
    for emissions in step_scores[:-1]:
        trellis.append(advance(trellis[-1], emissions))
    tags = [boundary_tags[1:]]
    for path_scores in reversed(trellis[1:]):
        tags.append((path_scores + transitions[:, tags[-1]]).argmax(axis=0))
    return np.array(tags[::-1], np.uint8).T.ravel()[len(padded) - num_tokens :]


def _decode_boundary_tags(
    block_scores: np.ndarray, initial_scores: np.ndarray
) -> np.ndarray:
    """Decode the initial tag and each block's last tag from ``block_scores[block, entry, exit]``."""
    best_scores = initial_scores.astype(float)
    backpointers = []
    for scores in block_scores:
        path_scores = best_scores[:, None] + scores
        backpointers.append(path_scores.argmax(axis=0))
        best_scores = path_scores.max(axis=0)
    boundary_tags = [best_scores.argmax()]
    for backpointer in reversed(backpointers):
        boundary_tags.append(backpointer[boundary_tags[-1]])
    return np.array(boundary_tags[::-1])


def _add_outside_scores(scores: np.ndarray) -> np.ndarray:
    return np.insert(scores, OUTSIDE, 0, axis=-1)
