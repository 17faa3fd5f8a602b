"""Shifted Hilbert curves over random projections of vectors.

Liao, Lopez and Leutenegger, "High Dimensional Similarity Search with Space Filling Curves" (2001).
Keys are computed as in Skilling, "Programming the Hilbert curve" (2004). Maximum inner product
search is reduced to nearest neighbour search as in Neyshabur and Srebro, "On Symmetric and
Asymmetric LSHs" (2015).
"""

from typing import NamedTuple

import numpy as np

AXES = 12
BITS = 5
# Maximum shift of a curve along each axis, as a fraction of its grid.
SHIFT = 0.125
# With this slope, tanh maps a standard normal variable to a roughly uniform distribution.
EQUALIZATION_SLOPE = 0.85


class HilbertCurves(NamedTuple):
    """Projection direction, mean, standard deviation and shift for each curve and axis."""

    directions: np.ndarray
    centres: np.ndarray
    spreads: np.ndarray
    shifts: np.ndarray
    longest: float

    def keys(self, vectors: np.ndarray, is_query: np.ndarray) -> np.ndarray:
        """Compute each vector's Hilbert key on every curve."""
        norms = np.where(is_query, np.linalg.norm(vectors, axis=1), self.longest)
        z_scores = (
            _project_to_sphere(vectors, norms) @ self.directions - self.centres
        ) / self.spreads
        uniform = (np.tanh(EQUALIZATION_SLOPE * z_scores) + 1) / 2
        cells = ((1 - SHIFT) * uniform + self.shifts) * 2**BITS
        return hilbert_keys(cells.astype(np.int64).T, BITS)


def fit_curves(
    sample: np.ndarray, max_norm: float, num_curves: int, seed: int
) -> HilbertCurves:
    """Fit curves with grids centred on a sample of vectors whose norms are at most `max_norm`."""
    rng = np.random.default_rng(seed)
    points = _project_to_sphere(sample, np.full(len(sample), max_norm))
    dim = points.shape[1]
    # Orthogonal directions are less redundant than independently sampled ones.
    bases = np.linalg.qr(rng.normal(size=(num_curves * AXES // dim + 1, dim, dim))).Q
    directions = (
        bases.mT.reshape(-1, dim)[: num_curves * AXES].reshape(num_curves, AXES, dim).mT
    )
    projected = points @ directions
    return HilbertCurves(
        directions,
        projected.mean(axis=1, keepdims=True),
        projected.std(axis=1, keepdims=True) + 1e-9,
        rng.uniform(0, SHIFT, (num_curves, 1, AXES)),
        max_norm,
    )


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each grid cell. `cells[i]` holds the coordinates on axis `i`."""
    axes = cells.copy()
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_reflected = axis >> level & 1
            swap_mask = np.where(is_reflected, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_reflected, low_mask, swap_mask)
            axis ^= swap_mask
    # The interleaved bits are the Gray code of the Hilbert index.
    keys = np.zeros_like(axes[0])
    for level in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys


def _project_to_sphere(vectors: np.ndarray, max_norms: np.ndarray) -> np.ndarray:
    """Divide vectors by upper bounds on their norms and append a coordinate to reach unit norm."""
    scaled = np.nan_to_num(vectors / max_norms[:, None]).clip(-1, 1)
    residual = np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))
    return np.column_stack([scaled, residual])
