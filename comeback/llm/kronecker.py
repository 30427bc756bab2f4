"""Exact inner products of integer vectors, using Kronecker substitution to compute several per multiplication.

The same component of several candidates is biased to be non-negative and packed into separate bit fields of
one wide integer. Multiplying that integer by an anchor component scales all fields at once, so summing over the
components leaves each candidate's score in its own field. Intermediate carries between fields and integer
overflow are harmless: the arithmetic is modular, and only the final values have to fit.
"""

import math
from fractions import Fraction

import numpy as np

LONG = np.iinfo(np.int64)

# Usable bits per machine word. Wider fields are packed into Python integers, FIELDS_PER_BIG_WORD fields each.
WORD_BITS = 63
FIELDS_PER_BIG_WORD = 16


def norm_upper_bound(vectors: np.ndarray) -> int:
    """Return a positive integer upper bound on the L2 norm of every row."""
    max_abs = np.abs(vectors).max(initial=1)
    max_scaled_norm = np.linalg.norm(vectors / max_abs, axis=1).max(initial=1)
    return math.ceil(Fraction(max_abs) * Fraction(max_scaled_norm * (1 + 1e-9)))


class PackedCandidates:
    """A matrix of integer-valued doubles, bit-packed for anchors with an L2 norm of at most ``max_anchor_norm``."""

    def __init__(self, candidates: np.ndarray, max_anchor_norm: int):
        self._n_candidates, n_components = candidates.shape
        # By the Cauchy-Schwarz inequality, a score plus this bound lies between 0 and twice the bound.
        self._score_bound = max_anchor_norm * norm_upper_bound(candidates)
        self.field_bits = (2 * self._score_bound).bit_length()
        self._word = np.int64 if self.field_bits <= WORD_BITS else object
        self.n_fields = WORD_BITS // self.field_bits or FIELDS_PER_BIG_WORD
        self._shifts = (self.field_bits * np.arange(self.n_fields)).astype(self._word)
        self._bias = -int(candidates.min(initial=0))

        n_words = -(-self._n_candidates // self.n_fields)
        padded = np.pad(
            candidates, [(0, n_words * self.n_fields - self._n_candidates), (0, 0)]
        )
        fields = (self._whole(padded) + self._bias).reshape(
            self.n_fields, n_words, n_components
        )
        self._words = (fields << self._shifts[:, None, None]).sum(axis=0)

    def scores(self, anchor: np.ndarray) -> np.ndarray:
        """Return the anchor's inner product with every candidate, clamped to the int64 range."""
        anchor = self._whole(anchor)
        correction = self._score_bound - self._bias * anchor.sum(keepdims=True)
        packed_sums = self._words @ anchor + (correction << self._shifts).sum(
            keepdims=True
        )
        fields = (packed_sums >> self._shifts[:, None]) & ((1 << self.field_bits) - 1)
        scores = fields.ravel()[: self._n_candidates] - self._score_bound
        return (
            scores.clip(LONG.min, LONG.max).astype(np.int64)
            if self._word is object
            else scores
        )

    def _whole(self, values: np.ndarray) -> np.ndarray:
        return (
            np.frompyfunc(int, 1, 1)(values)
            if self._word is object
            else values.astype(np.int64)
        )
