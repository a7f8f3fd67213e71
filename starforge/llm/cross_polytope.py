"""Cross-polytope LSH with fast pseudo-rotations and multiprobing.

A unit vector is rotated by three rounds of random sign flips and Hadamard transforms, then hashed
to the nearest signed axis. See Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt,
"Practical and Optimal LSH for Angular Distance".
"""

import math

import numpy as np

from starforge.llm.arrays import blocks

_NUM_TRANSFORMS = 3
_CELLS_PER_BATCH = 1 << 18


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Hadamard transform to each column. Length must be a power of two."""
    dim, num_columns = columns.shape
    for level in range(dim.bit_length() - 1):
        halves = columns.reshape(-1, 2, num_columns << level)
        columns = np.stack(
            [halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]], axis=1
        )
    return columns.reshape(dim, num_columns) / math.sqrt(dim)


class CrossPolytopeHash:
    """LSH tables fitted to a sample of vectors, each with at least ``buckets`` buckets.

    A table that needs more buckets than there are signed axes concatenates several hashes. Bucket
    ids are unique across tables.
    """

    def __init__(self, sample: np.ndarray, buckets: int, tables: int, seed: int = 0):
        self._centre = sample.mean(axis=0)
        self._radius = (
            float(np.median(np.linalg.norm(sample - self._centre, axis=1))) or 1.0
        )
        self._width = 1 << sample.shape[1].bit_length()
        self._axes, self.buckets = [self._width], 2 * self._width
        while self.buckets < buckets:
            self._axes.append(min(self._width, math.ceil(buckets / self.buckets / 2)))
            self.buckets *= 2 * self._axes[-1]
        shape = (tables, len(self._axes), _NUM_TRANSFORMS, self._width, 1)
        self._signs = np.random.default_rng(seed).choice(np.float32([-1, 1]), shape)

    def probes(self, vectors: np.ndarray, num_probes: int = 1) -> np.ndarray:
        """Return the likeliest neighbour buckets per vector and table, its own bucket first."""
        num_probes = min(num_probes, self.buckets)
        bucket_ids = np.empty((len(vectors), len(self._signs), num_probes), np.int64)
        for batch in blocks(
            len(vectors), max(_CELLS_PER_BATCH // (self._width * num_probes), 1)
        ):
            points = self._on_sphere(vectors[batch])
            for table in range(len(self._signs)):
                bucket_ids[batch, table] = self._probe_table(points, table, num_probes)
        return bucket_ids

    def _on_sphere(self, vectors: np.ndarray) -> np.ndarray:
        """Map to unit columns by inverse stereographic projection, which also encodes magnitude."""
        scaled = (vectors - self._centre) / self._radius
        squared_norms = np.einsum("ij,ij->i", scaled, scaled)
        points = np.zeros((self._width, len(vectors)), np.float32)
        points[: scaled.shape[1]] = 2 * scaled.T / (squared_norms + 1)
        points[scaled.shape[1]] = 1 - 2 / (squared_norms + 1)
        return points

    def _probe_table(
        self, points: np.ndarray, table: int, num_probes: int
    ) -> np.ndarray:
        """Return each point's top buckets, scored by summing its coordinates along their axes."""
        codes = np.full((points.shape[1], 1), table)
        scores = np.zeros(codes.shape, np.float32)
        for num_axes, rotation in zip(self._axes, self._signs[table]):
            rotated = points
            for signs in rotation:
                rotated = hadamard_transform(rotated * signs)
            signed_coords = np.vstack([rotated[:num_axes], -rotated[:num_axes]]).T
            scores = (scores[:, :, None] + signed_coords[:, None, :]).reshape(
                len(codes), -1
            )
            if num_probes == 1:
                top_idx = scores.argmax(axis=1, keepdims=True)
            else:
                top_idx = np.argsort(-scores, axis=1, kind="stable")[:, :num_probes]
            prefix_idx, axis = np.divmod(top_idx, 2 * num_axes)
            codes = np.take_along_axis(codes, prefix_idx, axis=1) * 2 * num_axes + axis
            scores = np.take_along_axis(scores, top_idx, axis=1)
        return codes
