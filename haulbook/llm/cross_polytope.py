"""Cross-polytope LSH for unit vectors (Andoni et al., "Practical and optimal LSH", 2015).

Each vector is randomly rotated and hashed to its nearest signed axis. The rotation is approximated
in O(d log d) by three rounds of random sign flips and a fast Hadamard transform.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from haulbook.llm.batches import mix_hash64

_MIN_DIMENSIONS = 64
_NUM_ROUNDS = 3


@dataclass(frozen=True)
class CrossPolytopeLSH:
    """Multi-probe LSH with ``tables`` hash tables, each combining ``rotations`` axis hashes.

    A vector probes its primary bucket and ``probes - 1`` others. Each extra probe substitutes the
    second-nearest axis in one of the rotations with the smallest margin. The defaults give over 99%
    recall at cosine similarity 0.98. A lower threshold needs fewer rotations or more tables.
    """

    tables: int = 10
    rotations: int = 4
    probes: int = 3
    seed: int = 0

    def __post_init__(self):
        if (
            min(self.tables, self.rotations, self.probes) < 1
            or self.probes > self.rotations + 1
        ):
            raise ValueError(
                "counts must be positive, and probes at most rotations + 1"
            )

    def buckets(self, unit_vectors: np.ndarray, salts: np.ndarray) -> np.ndarray:
        """Hash unit vectors of equal dimension to 64-bit buckets indexed by (vector, table, probe).

        Probe 0 is the primary bucket. Vectors with different salts or dimensions share no bucket.
        """
        num_vectors, dim = unit_vectors.shape
        padded_dim = max(1 << (dim - 1).bit_length(), _MIN_DIMENSIONS)
        padded = np.zeros((padded_dim, 1, num_vectors), np.float32)
        padded[:dim, 0] = unit_vectors.T
        rng = np.random.default_rng([self.seed, dim])
        bucket_ids = np.empty((self.tables, self.probes, num_vectors), np.uint64)
        for table in bucket_ids:
            rotated = padded
            for signs in rng.choice(
                np.float32([-1, 1]), (_NUM_ROUNDS, padded_dim, self.rotations, 1)
            ):
                rotated = hadamard_transform(rotated * signs)
            keys = rng.integers(1 << 63, size=(self.rotations, 1), dtype=np.uint64)
            (best, best_score), (second, second_score) = _pop_nearest_axis(
                rotated
            ), _pop_nearest_axis(rotated)
            best = mix_hash64(keys + best)
            second = mix_hash64(keys + second)
            probe_rotations = np.argsort(
                best_score - second_score, axis=0, kind="stable"
            )[: self.probes - 1]
            table[:] = best.sum(axis=0) + salts.view(np.uint64)
            table[1:] += np.take_along_axis(second - best, probe_rotations, axis=0)
        return bucket_ids.view(np.int64).transpose(2, 0, 1)


def hadamard_transform(values: np.ndarray) -> np.ndarray:
    """Apply the unnormalized Walsh-Hadamard transform in place along the first axis."""
    num_blocks = len(values) // 2
    while num_blocks:
        halves = values.reshape(num_blocks, 2, -1)
        difference = halves[:, 0] - halves[:, 1]
        halves[:, 0] += halves[:, 1]
        halves[:, 1] = difference
        num_blocks //= 2
    return values


def _pop_nearest_axis(rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the nearest signed axis and the magnitude along it, zeroing that coordinate in place."""
    axis = np.abs(rotated).argmax(axis=0)[None]
    coordinate = np.take_along_axis(rotated, axis, axis=0)[0]
    np.put_along_axis(rotated, axis, 0, axis=0)
    return (2 * axis[0] + (coordinate < 0)).astype(np.uint64), np.abs(coordinate)
