"""A linear-chain conditional random field with binary tags (0 and 1).

The score of a tag sequence is the sum of the feature weights of the tokens tagged 1, plus a ``coupling`` for
each adjacent pair of such tokens. With two tags, this can express any transition matrix within a sequence.
All sequences are concatenated into one array, with no coupling across sequence boundaries.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from ridgecast.llm.arrays import sizes_to_offsets
from ridgecast.llm.lbfgs import minimise

FEATURE_BITS = 22
_MAX_SCORE = 40.0


def _scan_mobius_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Return every value of the recurrence ``x = (a * x + b) / (c * x + 1)``, one step per element, from ``x = 0``.

    Two steps compose into one of the same form, so a recursive prefix scan needs only O(log n) array
    operations. One very long text is therefore no slower than many short ones.
    """
    if len(a) < 2:
        return b
    even = slice(0, len(a) - 1, 2)
    odd = slice(1, None, 2)
    scale = 1 / (c[odd] * b[even] + 1)
    values = np.empty(len(a))
    values[0] = b[0]
    values[odd] = _scan_mobius_recurrence(
        (a[odd] * a[even] + b[odd] * c[even]) * scale,
        (a[odd] * b[even] + b[odd]) * scale,
        (c[odd] * a[even] + c[even]) * scale,
    )
    previous = values[1:-1:2]
    values[2::2] = (a[2::2] * previous + b[2::2]) / (c[2::2] * previous + 1)
    return values


class Posterior(NamedTuple):
    """Per token: the probability of tag 1, the joint probability with its predecessor, and its contribution to log Z."""

    tagged: np.ndarray
    tagged_pair: np.ndarray
    log_partition: np.ndarray


def forward_backward(
    scores: np.ndarray, coupling: float, sizes: np.ndarray
) -> Posterior:
    """Compute exact marginals for sequences of the given sizes. Messages are the odds of tag 1 against tag 0."""
    has_predecessor = np.ones(len(scores) + 1, bool)
    has_predecessor[sizes_to_offsets(sizes)] = False
    transition = np.where(has_predecessor, np.exp(coupling), 1.0)
    ones = np.ones(len(scores))
    emission = np.exp(np.clip(scores, -_MAX_SCORE, _MAX_SCORE))
    forward = _scan_mobius_recurrence(emission * transition[:-1], emission, ones)
    backward = _scan_mobius_recurrence(
        (emission * transition[1:])[::-1], emission[::-1], ones
    )[::-1]
    prev_forward = np.append(0, forward)[:-1]
    joint = prev_forward * transition[:-1] * backward
    total = 1 + prev_forward + backward + joint
    return Posterior(
        (backward + joint) / total,
        joint / total * has_predecessor[:-1],
        np.log1p(forward),
    )


@dataclass(frozen=True)
class ChainTagger:
    """A CRF tagger with one of ``weights`` for each of the hashed ``features``. Feature 0 means no feature."""

    features: np.ndarray
    weights: np.ndarray
    bias: float = -12.0
    coupling: float = 0.0

    @classmethod
    def untrained(cls) -> "ChainTagger":
        """Return a tagger that predicts tag 0 for every token."""
        return cls(np.empty(0, np.int64), np.empty(0))

    def weight_table(self) -> np.ndarray:
        """Return a dense weight array indexed by feature hash."""
        table = np.zeros(1 << FEATURE_BITS, np.float32)
        table[self.features] = self.weights
        return table

    def marginals(
        self, table: np.ndarray, token_features: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Return each token's probability of tag 1. ``token_features`` has shape (feature types, tokens)."""
        scores = self.bias + table.take(token_features).sum(axis=0, dtype=float)
        return forward_backward(scores, self.coupling, sizes).tagged

    def refit(
        self,
        token_features: np.ndarray,
        tags: np.ndarray,
        sizes: np.ndarray,
        l2: float = 0.05,
    ) -> "ChainTagger":
        """Maximise the conditional likelihood of ``tags`` from a warm start, regularising towards the untrained model."""
        features, feature_indices = np.unique(token_features, return_inverse=True)
        is_tagged_pair = tags & np.roll(tags, 1)
        is_tagged_pair[sizes_to_offsets(sizes)[:-1][sizes > 0]] = False
        prior = np.append(
            np.zeros(len(features)), [ChainTagger.bias, ChainTagger.coupling]
        )

        def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
            scores = params[-2] + params.take(feature_indices).sum(axis=0)
            posterior = forward_backward(scores, params[-1], sizes)
            errors = posterior.tagged - tags
            gradient = np.bincount(
                feature_indices.ravel(),
                np.tile(errors, len(feature_indices)),
                len(features),
            ) * (features > 0)
            gradient = np.append(
                gradient,
                [errors.sum(), posterior.tagged_pair.sum() - is_tagged_pair.sum()],
            )
            gold_score = (
                np.minimum(scores[tags], _MAX_SCORE).sum()
                + params[-1] * is_tagged_pair.sum()
            )
            delta = params - prior
            return (
                posterior.log_partition.sum() - gold_score + l2 / 2 * delta @ delta,
                gradient + l2 * delta,
            )

        initial_params = np.append(
            self.weight_table()[features].astype(float), [self.bias, self.coupling]
        )
        params = minimise(loss_and_gradient, initial_params)
        return ChainTagger(features, params[:-2], params[-2], params[-1])
