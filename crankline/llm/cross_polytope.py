"""Multiprobe cross-polytope LSH for angular distance (Andoni et al., 2015).

Each vector is pseudo-randomly rotated by three rounds of sign flips and fast Hadamard transforms, then
hashed to the nearest vertex (signed axis). Each table concatenates several such hashes. A near neighbour
with a different hash most likely maps to one of the next-nearest vertices, so those buckets are probed too.
"""

from dataclasses import dataclass

import numpy as np

from crankline.llm.darts import splitmix64


@dataclass(frozen=True)
class CrossPolytope:
    """LSH family with (2 * dimensions) ** `hashes` buckets per table, which should be at least the vector count."""

    tables: int = 16
    hashes: int = 4
    probes: int = 4
    seed: int = 0

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return distinct 64-bit keys with shape (vectors, tables, probes). Probe 0 is the vector's primary bucket."""
        num_vectors, dimensions = vectors.shape
        padded = np.zeros(
            (1 << (max(dimensions, self.probes, 16) - 1).bit_length(), num_vectors),
            np.float32,
        )
        padded[:dimensions] = normalize_rows(vectors).T
        flips = np.random.default_rng(self.seed).choice(
            np.float32([-1, 1]), (self.tables, self.hashes, 3, len(padded))
        )
        salts = splitmix64(
            np.arange(self.tables, dtype=np.uint64)
            + np.uint64(dimensions * self.tables)
        )
        table_keys = [
            self._probed(padded, rotations, salt)
            for rotations, salt in zip(flips, salts)
        ]
        return np.stack(table_keys, axis=1).view(np.int64)

    def _probed(
        self, padded: np.ndarray, rotations: np.ndarray, salt: np.uint64
    ) -> np.ndarray:
        """Return one table's lowest-cost probe keys. A vertex's cost is its squared gap to the nearest vertex."""
        num_vectors = padded.shape[1]
        keys = np.full((num_vectors, 1), salt)
        costs = np.zeros((num_vectors, 1))
        for flips in rotations:
            rotated = padded
            for signs in flips:
                rotated = hadamard_transform(rotated * signs[:, None])
            vertices, gaps = _nearest_vertices(
                np.ascontiguousarray(rotated.T), self.probes
            )
            # Append vertices as the low-order digits, so a table's keys share a prefix and compress well.
            keys = (
                keys[:, :, None] * np.uint64(2 * len(padded)) + vertices[:, None]
            ).reshape(num_vectors, -1)
            costs = (costs[:, :, None] + gaps[:, None] ** 2).reshape(num_vectors, -1)
            best_probes = np.argsort(costs, axis=1, kind="stable")[:, : self.probes]
            keys = np.take_along_axis(keys, best_probes, 1)
            costs = np.take_along_axis(costs, best_probes, 1)
        return keys


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the unnormalized Walsh-Hadamard transform to each column in place. Length must be a power of two."""
    stride = 1
    while stride < len(columns):
        halves = columns.reshape(-1, 2, stride * columns.shape[1])
        difference = halves[:, 0] - halves[:, 1]
        halves[:, 0] += halves[:, 1]
        halves[:, 1] = difference
        stride *= 2
    return columns


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row in double precision. Exact power-of-two scaling first avoids overflow and underflow."""
    vectors = vectors.astype(np.float64)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _nearest_vertices(rotated: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's `k` nearest vertices, nearest first, and their gaps in coordinate magnitude to the first."""
    row_idx = np.arange(len(rotated))
    magnitudes = np.abs(rotated)
    vertices = np.empty((len(rotated), k), np.uint64)
    scores = np.empty((len(rotated), k))
    for rank in range(k):
        axis = magnitudes.argmax(axis=1)
        vertices[:, rank], scores[:, rank] = (
            2 * axis + (rotated[row_idx, axis] < 0),
            magnitudes[row_idx, axis],
        )
        magnitudes[row_idx, axis] = -1
    return vertices, scores[:, :1] - scores
