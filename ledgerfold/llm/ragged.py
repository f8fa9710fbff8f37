"""Ragged arrays: variable-length rows stored contiguously in flat NumPy arrays."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_indices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated index ranges of the given segments."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values``. Empty segments sum to 0."""
    is_nonempty = np.diff(offsets) > 0
    sums = np.zeros(len(is_nonempty), values.dtype)
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty])
    return sums


class SparseRows(NamedTuple):
    """A CSR sparse matrix: row ``i`` has the ``columns`` and ``values`` from ``offsets[i]`` to ``offsets[i + 1]``."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def take(self, row_indices: np.ndarray) -> SparseRows:
        """Select rows by index, in the given order."""
        lengths = self.offsets[row_indices + 1] - self.offsets[row_indices]
        entry_indices = segment_indices(self.offsets[row_indices], lengths)
        return SparseRows(
            lengths_to_offsets(lengths),
            self.columns[entry_indices],
            self.values[entry_indices],
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a dense vector."""
        return segment_sums(weights[self.columns] * self.values, self.offsets)
