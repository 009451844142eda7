"""One-bit quantization of unit vectors for unbiased inner product estimates (Gao and Long, 2024).

Each vector is randomly rotated and only the signs are kept. Its correction factor is the inner
product of the vector with its own code. A query's inner product with the code, divided by that
factor, is an unbiased estimate of its inner product with the vector, with known variance. For
use as a query, each vector is also quantized to four bits per component with stochastic rounding.
"""

from typing import NamedTuple

import numpy as np

# The half-width of the confidence interval, in standard errors for unrelated vectors. At a cosine
# similarity of 0.9 the error is less than half as large, so this is about five standard errors.
CONFIDENCE = 2.5

_BITS_PER_WORD = 64
_MAX_QUANTIZATION_LEVEL = 7


class Codes(NamedTuple):
    """Quantized vectors: packed sign bits, correction factors, packed levels and step sizes."""

    bits: np.ndarray
    factors: np.ndarray
    levels: np.ndarray
    steps: np.ndarray

    def take(self, indices: np.ndarray) -> "Codes":
        """Select the codes of the vectors at ``indices``."""
        return Codes(*(field[indices] for field in self))

    def queries(self) -> np.ndarray:
        """Dequantize each vector into a row that is an unbiased estimate of the rotated vector."""
        levels = np.hstack([self.levels >> 4, self.levels & 15]).astype(np.float32)
        return (levels - _MAX_QUANTIZATION_LEVEL) * self.steps[:, None]

    def estimators(self) -> np.ndarray:
        """Return one column per vector; its product with a query estimates cosine similarity."""
        signs = np.unpackbits(self.bits, axis=1).astype(np.float32) * 2 - 1
        return signs.T / (self.factors * np.float32(signs.shape[1] ** 0.5))

    def margins(self) -> np.ndarray:
        """Return the margin of error for each vector's estimates."""
        tangents = np.sqrt(np.maximum(1 - self.factors**2, 0)) / self.factors
        return tangents * np.float32(CONFIDENCE / (8 * self.bits.shape[1] - 1) ** 0.5)


def random_rotation(dimensions: int, seed: int) -> np.ndarray:
    """Build a uniformly random rotation matrix that pads vectors to a multiple of 64 dimensions."""
    padded_dim = -(-dimensions // _BITS_PER_WORD) * _BITS_PER_WORD
    q, r = np.linalg.qr(
        np.random.default_rng([seed, dimensions]).normal(size=(padded_dim, dimensions))
    )
    return (q * np.sign(np.diag(r))).T


def encode(rotated: np.ndarray, seed: int) -> Codes:
    """Quantize rotated unit vectors."""
    factors = np.abs(rotated).sum(axis=1) / rotated.shape[1] ** 0.5
    steps = np.abs(rotated).max(axis=1) / _MAX_QUANTIZATION_LEVEL
    dither = np.random.default_rng(seed).random(rotated.shape[1])
    high, low = np.hsplit(
        (rotated / steps[:, None] + _MAX_QUANTIZATION_LEVEL + dither).astype(np.uint8),
        2,
    )
    bits = np.packbits(rotated > 0, axis=1)
    return Codes(
        bits, factors.astype(np.float32), high << 4 | low, steps.astype(np.float32)
    )
