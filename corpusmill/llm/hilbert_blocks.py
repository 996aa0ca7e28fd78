"""Exact nearest-centroid assignment for integer points grouped into blocks along a Hilbert curve.

The curve preserves locality, so each block has a small bounding box. A centroid whose minimum distance to the box
exceeds another centroid's maximum distance cannot be nearest to any point inside, and is pruned for that block.
"""

from dataclasses import dataclass

import numpy as np

KEY_BITS = 48


def compute_hilbert_keys(points: np.ndarray, low: int, high: int) -> np.ndarray:
    """Quantize points to a grid over the cube ``[low, high]`` and return Hilbert keys below ``2 ** KEY_BITS``."""
    axes = points.T[:KEY_BITS].astype(np.int64)
    bits = min(KEY_BITS // len(axes), 16)
    return compute_hilbert_indices(
        (((axes - low) << bits) // (high - low + 1)).astype(np.uint16, order="C"), bits
    )


def compute_hilbert_indices(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Compute Hilbert indices of ``bits``-bit coordinates shaped ``[axis, point]``, following Skilling (2004)."""
    axes = coordinates.copy()
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            invert_mask = (axis >> level & 1) * low_mask
            swap_mask = (axes[0] ^ axis) & (low_mask ^ invert_mask)
            axes[0] ^= invert_mask | swap_mask
            axis ^= swap_mask
    # Decode the resulting Gray code, whose bits are interleaved across the axes from most to least significant.
    indices = np.zeros(axes.shape[1], np.int64)
    parity = np.zeros(axes.shape[1], axes.dtype)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            parity ^= axis >> level & 1
            indices <<= 1
            indices |= parity
    return indices


@dataclass(frozen=True)
class Blocks:
    """Blocks of ``points[block, index, axis]`` with bounding boxes and sums; points beyond ``counts`` are padding."""

    points: np.ndarray
    counts: np.ndarray
    low: np.ndarray
    high: np.ndarray
    sums: np.ndarray

    @classmethod
    def of(cls, sorted_points: np.ndarray, block_size: int) -> "Blocks":
        """Split points into blocks of ``block_size``, padding the last block by repeating its last point."""
        starts = np.arange(0, len(sorted_points), block_size)
        points = sorted_points[
            np.minimum(starts[:, None] + np.arange(block_size), len(sorted_points) - 1)
        ]
        sums = np.add.reduceat(sorted_points, starts, dtype=np.int64)
        return cls(
            points,
            np.minimum(len(sorted_points) - starts, block_size),
            points.min(axis=1),
            points.max(axis=1),
            sums,
        )

    def shortlists(self, codebook: np.ndarray) -> np.ndarray:
        """Return a ``[block, centroid]`` mask of centroids that may be nearest (or tied) within each bounding box.

        The reference centroid has the smallest maximum distance to the box. Another centroid remains a candidate
        if its minimum distance is within that bound and it is no farther than the reference from the corner that
        favours it most.
        """
        low, high = self.low[:, None], self.high[:, None]
        min_distances = _squared_norms(np.clip(codebook, low, high) - codebook)
        max_distances = _squared_norms(np.maximum(codebook - low, high - codebook))
        reference = codebook[max_distances.argmin(axis=1), None]
        corner = np.where(codebook > reference, high, low)
        passes_corner_test = _squared_norms(corner - codebook) <= _squared_norms(
            corner - reference
        )
        return (
            min_distances <= max_distances.min(axis=1, keepdims=True)
        ) & passes_corner_test

    def assign(self, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each non-padding point's nearest centroid (lowest index on ties) and squared distance."""
        labels, distances = _find_nearest_centroids(
            self.points, self.shortlists(codebook), codebook
        )
        is_valid = self._is_real()
        return labels[is_valid], distances[is_valid]

    def totals(self, codebook: np.ndarray) -> np.ndarray:
        """Return one row per centroid with the sum of its assigned points, followed by their count.

        Blocks with a single candidate centroid use their precomputed sums without scanning their points.
        """
        candidate_mask = self.shortlists(codebook)
        is_ambiguous = candidate_mask.sum(axis=1) > 1
        totals = np.zeros((len(codebook), codebook.shape[1] + 1), np.int64)
        np.add.at(
            totals,
            candidate_mask[~is_ambiguous].argmax(axis=1),
            np.column_stack([self.sums, self.counts])[~is_ambiguous],
        )

        points = self.points[is_ambiguous]
        is_valid = self._is_real()[is_ambiguous]
        labels, _ = _find_nearest_centroids(
            points, candidate_mask[is_ambiguous], codebook
        )
        for label, total in enumerate(totals):
            assigned_points = points[is_valid & (labels == label)]
            total += np.append(
                assigned_points.sum(axis=0, dtype=np.int64), len(assigned_points)
            )
        return totals

    def _is_real(self) -> np.ndarray:
        return np.arange(self.points.shape[1]) < self.counts[:, None]


def _find_nearest_centroids(
    points: np.ndarray, candidate_mask: np.ndarray, codebook: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    labels = np.zeros(points.shape[:2], np.uint8)
    min_distances = np.full(points.shape[:2], np.iinfo(np.int64).max)
    for label, centroid in enumerate(codebook):
        block_ids = np.flatnonzero(candidate_mask[:, label])
        distances = _squared_norms(points[block_ids] - centroid)
        labels[block_ids] = np.where(
            distances < min_distances[block_ids], label, labels[block_ids]
        )
        min_distances[block_ids] = np.minimum(distances, min_distances[block_ids])
    return labels, min_distances


def _squared_norms(differences: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", differences, differences)
