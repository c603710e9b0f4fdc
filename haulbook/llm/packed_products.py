"""Exact integer inner products, computed several per multiplication by Kronecker substitution."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np

# The inner product of two vectors with squared norms below this limit fits in an int64.
SQUARED_LENGTH_LIMIT = 2**63

_ANCHOR_BATCH_SIZE = 32


class PackedVectors:
    """Integer vectors packed into 64-bit words, with one bit field per vector.

    Components are biased to be non-negative. Multiplying a word by one component of an anchor then
    multiplies all its fields, and summing over the components leaves one inner product in each
    field. Intermediate values may carry between fields, but the arithmetic is exact modulo 2**64,
    so only the final scores must fit. ``bound`` is an upper bound on their absolute value. Unit
    vectors quantized in steps of 1/256 pack three per word.
    """

    def __init__(self, vectors: np.ndarray, bound: int):
        bit_width = max((2 * bound).bit_length(), 1)
        self.fields = 64 // bit_width
        self._count = len(vectors)
        self._bound = np.uint64(bound)
        self._shifts = np.arange(self.fields, dtype=np.uint64) * np.uint64(bit_width)
        self._mask = np.uint64(2**bit_width - 1)
        self._ones = (np.uint64(1) << self._shifts).sum()

        bias = -int(vectors.min(initial=0))
        num_groups = math.ceil(len(vectors) / self.fields)
        biased = (
            np.pad(vectors, ((0, num_groups * self.fields - len(vectors)), (0, 0)))
            + bias
        )
        grouped = biased.view(np.uint64).reshape(
            num_groups, self.fields, vectors.shape[1]
        )
        self._words = (grouped << self._shifts[:, None]).sum(axis=1)
        self._bias = np.uint64(bias)

    def scores(self, anchors: np.ndarray) -> np.ndarray:
        """Return the inner product matrix, with one row per anchor and one column per vector."""
        factors = anchors.view(np.uint64)
        sums = np.einsum("ad,gd->ag", factors, self._words)
        # Remove the bias from every field, and add the bound so that no field is negative.
        sums += ((self._bound - self._bias * factors.sum(axis=1)) * self._ones)[:, None]
        fields = (sums[:, :, None] >> self._shifts & self._mask) - self._bound
        return fields.view(np.int64).reshape(len(anchors), -1)[:, : self._count]


def iter_inner_products(
    anchors: np.ndarray, vectors: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield each anchor's exact inner products with all the vectors."""
    packed = PackedVectors(vectors, inner_product_bound(anchors, vectors))
    for start in range(0, len(anchors), _ANCHOR_BATCH_SIZE):
        yield from packed.scores(anchors[start : start + _ANCHOR_BATCH_SIZE])


def inner_product_bound(anchors: np.ndarray, vectors: np.ndarray) -> int:
    """Return the Cauchy-Schwarz upper bound on the absolute value of any inner product."""
    max_squared_norms = (
        int((rows * rows).sum(axis=1).max(initial=0)) for rows in (anchors, vectors)
    )
    return math.isqrt(math.prod(max_squared_norms))
