"""Multiprobe cross-polytope LSH (Andoni et al., "Practical and Optimal LSH", 2015).

Three rounds of random sign flips and a fast Hadamard transform approximate a random rotation. Each
vector hashes to the signed axis nearest to its rotated direction.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tillhouse.llm import arrays

_ROUNDS = 3


def hadamard(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Hadamard transform to each column (length must be a power of two)."""
    size, stride = len(columns), 1
    result = columns / columns.dtype.type(math.sqrt(size))
    while stride < size:
        pairs = result.reshape(size // (2 * stride), 2, -1)
        result = np.stack(
            [pairs[:, 0] + pairs[:, 1], pairs[:, 0] - pairs[:, 1]], axis=1
        )
        stride *= 2
    return result.reshape(columns.shape)


@dataclass(frozen=True)
class CrossPolytope:
    """Independent hash tables of ``2**bits`` buckets each, with bucket IDs unique across tables.

    Each table concatenates enough polytope hashes to fill ``bits``; the last may use fewer axes.

    Attributes:
        dimension: the vector dimension, which must be a power of two.
        tables: the number of hash tables.
        bits: the number of hash bits per table.
        seed: the seed for the random rotations.
    """

    dimension: int
    tables: int
    bits: int
    seed: int = 0

    def buckets(self, vectors: np.ndarray, n_probes: int = 1) -> np.ndarray:
        """Return the ``n_probes`` nearest bucket IDs for each vector and table, nearest first."""
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        unit_vectors = np.ascontiguousarray(
            scaled.T / np.linalg.norm(scaled, axis=1), np.float32
        )
        rows = np.arange(len(vectors))[:, None]
        buckets_by_table = []
        for table_id in range(self.tables):
            buckets = np.full((len(vectors), 1), table_id)
            scores = np.zeros((len(vectors), 1))
            for projections in self._signed_axes(unit_vectors, table_id):
                top_axes = _top_k_indices(projections, n_probes)
                candidate_scores = (
                    scores[:, :, None] + projections[rows, top_axes][:, None, :]
                )
                top_candidates = _top_k_indices(
                    candidate_scores.reshape(len(rows), -1), n_probes
                )
                prev_probes, axis_ranks = np.divmod(top_candidates, top_axes.shape[1])
                scores = candidate_scores[rows, prev_probes, axis_ranks]
                buckets = (
                    buckets[rows, prev_probes] * projections.shape[1]
                    + top_axes[rows, axis_ranks]
                )
            buckets_by_table.append(buckets)
        return np.stack(buckets_by_table, axis=1)

    def _signed_axes(
        self, unit_vectors: np.ndarray, table_id: int
    ) -> Iterator[np.ndarray]:
        """Yield the vectors' projections onto the signed axes of each polytope in a table."""
        bits_per_polytope = self.dimension.bit_length()
        for bit_offset in range(0, self.bits, bits_per_polytope):
            rotation_seed = arrays.ngram_hashes(
                np.array([self.seed, table_id, bit_offset]), 3
            )
            flips = (
                arrays.mix64(
                    rotation_seed + np.arange(_ROUNDS * self.dimension, dtype=np.uint64)
                )
                & 1
            )
            rotated = unit_vectors
            for signs in (1 - 2 * flips.astype(np.float32)).reshape(_ROUNDS, -1, 1):
                rotated = hadamard(rotated * signs)
            projections = rotated[
                : 2 ** (min(bits_per_polytope, self.bits - bit_offset) - 1)
            ].T
            yield np.concatenate([projections, -projections], axis=1)


def _top_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's ``k`` largest values, largest first."""
    if k == 1:
        return values.argmax(axis=1, keepdims=True)
    return np.argsort(-values, axis=1, kind="stable")[:, :k]
