"""Hilbert keys of randomly projected and shifted vectors."""

import numpy as np

_KEY_BITS = 12
# The width of each curve's grid and the maximum shift of its centre, in standard deviations.
_GRID_SPAN = 12.0
_MAX_SHIFT = 0.25


def hilbert_keys(coords: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index, as big-endian bytes, of each row of grid coordinates below ``2 ** bits``.

    Follows Skilling, "Programming the Hilbert curve" (2004): from the top bit down, the lower bits are reflected
    and exchanged into the orientation of their sub-cube. The interleaved bits then form a Gray code of the index.
    """
    axes = np.array(coords.T, np.uint16, order="C")
    for level in range(bits - 1, 0, -1):
        lower_mask = np.uint16((1 << level) - 1)
        for axis in axes:
            reflect_mask = ((axis >> level) & 1) * lower_mask
            exchange_mask = (axes[0] ^ axis) & (lower_mask ^ reflect_mask)
            axes[0] ^= reflect_mask | exchange_mask
            axis ^= exchange_mask
    gray_code = np.concatenate(
        [(axes >> level).astype(np.uint8) & 1 for level in reversed(range(bits))]
    )
    return np.ascontiguousarray(
        np.packbits(np.bitwise_xor.accumulate(gray_code), axis=0).T
    )


class ShiftedCurves:
    """A set of randomized Hilbert curves, each of which tends to sort nearby vectors close together.

    Each curve projects vectors onto ``n_components`` random orthogonal directions and quantizes them to a grid. The
    grids are randomly shifted so that their cell boundaries differ. ``mean`` and ``std`` are the vectors' mean and
    per-component standard deviation. Vectors outside the grid are clipped to its edge.
    """

    def __init__(
        self, mean: np.ndarray, std: float, count: int, n_components: int, seed: int
    ):
        rng = np.random.default_rng(seed)
        shape = len(mean), min(n_components, len(mean))
        self._centre = mean
        self._projections = [
            np.linalg.qr(rng.normal(size=shape)).Q / (std or 1) for _ in range(count)
        ]
        self._shifts = rng.uniform(-_MAX_SHIFT, _MAX_SHIFT, (count, shape[1]))

    def __len__(self) -> int:
        return len(self._shifts)

    def keys(self, vectors: np.ndarray, curve_index: int) -> np.ndarray:
        """Return one row of bytes per vector: a sort key that orders the vectors along the given curve."""
        projected = (vectors - self._centre) @ self._projections[
            curve_index
        ] + self._shifts[curve_index]
        coords = (np.nan_to_num(projected) / _GRID_SPAN + 0.5).clip(0, 1) * (
            (1 << _KEY_BITS) - 1
        )
        return hilbert_keys(coords.round(), _KEY_BITS)
