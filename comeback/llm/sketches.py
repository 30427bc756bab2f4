"""Random hyperplane (SimHash) sketches, whose expected Hamming distance is proportional to the angle between vectors.

Embeddings are often anisotropic: pairwise angles are small, so few hyperplanes through the origin separate any
pair. :class:`Sketcher` therefore measures angles at the centroid. Combined with each vector's distance from the
centroid, that angle gives the distance between two vectors by the law of cosines.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

# Sketch size in bits for isotropic vectors, and the maximum size for tightly clustered ones.
SKETCH_BITS = 256
MAX_SKETCH_BITS = 2048

ANGLE_STEPS = 512
ROUNDING_TOLERANCE = 1e-9


def sketch(vectors: np.ndarray, seed: int, n_bits: int = SKETCH_BITS) -> np.ndarray:
    """Compute an ``n_bits``-bit sketch of each row, packed into unsigned 64-bit integers."""
    (rng,) = np.random.default_rng(seed).spawn(1)
    hyperplanes = rng.standard_normal((vectors.shape[1], n_bits))
    return np.packbits(vectors @ hyperplanes > 0, axis=1).view(np.uint64)


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row of a matrix. Rows must be non-zero."""
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def separation_probability(cosine: float) -> float:
    """Return the probability that a random hyperplane separates two vectors with this cosine similarity."""
    return math.acos(cosine) / math.pi


def hamming_distance_bound(
    cosine: float, false_negative_rate: float, n_bits: int = SKETCH_BITS
) -> int:
    """Return the smallest Hamming distance exceeded with probability at most ``false_negative_rate`` at this cosine."""
    p = separation_probability(cosine)
    if p in (0, 1):
        return int(p) * n_bits
    n = np.arange(1, n_bits + 1)
    pmf = np.exp(
        np.cumsum(np.log((n_bits + 1 - n) / n))
        + n * math.log(p)
        + (n_bits - n) * math.log1p(-p)
    )
    return int((np.cumsum(pmf[::-1]) > false_negative_rate).sum())


def hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the pairwise Hamming distances between two sets of sketches."""
    distances = np.zeros((len(left), len(right)), np.uint16)
    for word in range(left.shape[1]):
        distances += np.bitwise_count(left[:, word, None] ^ right[:, word].copy())
    return distances


@dataclass(frozen=True)
class Sketcher:
    """Prunes candidate pairs whose cosine similarity is below ``threshold``.

    ``centres`` maps each vector dimensionality to a centroid and only affects how many pairs are pruned.
    ``top_cosines`` holds, for each Hamming distance, an upper confidence bound on the cosine of the centred vectors.
    """

    threshold: float
    centres: Mapping[int, np.ndarray]
    top_cosines: np.ndarray
    seed: int

    @classmethod
    def fit(
        cls,
        samples: Sequence[np.ndarray],
        threshold: float,
        false_negative_rate: float,
        seed: int,
    ) -> "Sketcher":
        """Fit a sketcher from one matrix of unit vectors per dimensionality.

        A pair at the threshold is pruned with probability at most ``false_negative_rate``.
        """
        centres = {
            unit_vectors.shape[1]: unit_vectors.mean(axis=0) for unit_vectors in samples
        }
        variance = max(samples, key=len).var(axis=0).sum() if samples else 1
        n_bits = SKETCH_BITS * round(1 / max(variance, SKETCH_BITS / MAX_SKETCH_BITS))
        cosines = np.cos(np.linspace(0, math.pi, ANGLE_STEPS + 1))
        bounds = [
            hamming_distance_bound(cosine, false_negative_rate, n_bits)
            for cosine in cosines[1:]
        ]
        return cls(
            threshold,
            centres,
            cosines[np.searchsorted(bounds, np.arange(n_bits + 1))],
            seed,
        )

    def sketch(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's sketch and radius (the normalized vector's distance from the centroid)."""
        centred = normalize_vectors(vectors) - self.centres.get(vectors.shape[1], 0)
        return sketch(centred, self.seed, len(self.top_cosines) - 1), np.linalg.norm(
            centred, axis=1
        )

    def may_be_close(
        self, distances: np.ndarray, left_radii: np.ndarray, right_radii: np.ndarray
    ) -> np.ndarray:
        """Return a mask of candidate pairs, given a :func:`hamming_distances` matrix and its row and column radii."""
        max_dot_products = self.top_cosines[distances] * np.outer(
            left_radii, right_radii
        )
        return (
            np.add.outer(left_radii**2 / 2, right_radii**2 / 2) - max_dot_products
            <= 1 - self.threshold + ROUNDING_TOLERANCE
        )
