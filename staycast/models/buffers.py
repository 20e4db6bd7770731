"""Reusable buffers and matrix multiplication helpers optimised for the small batches of a recurrent network."""

import math

import numpy as np

_CACHE_LINE = 64
_STRIP_ROWS, _MAX_STRIP_COLUMNS = 16, 960


class Buffers:
    """Named buffers reused across batches. Each is cache-line aligned so that vector loads do not span two lines."""

    def __init__(self):
        self._memory: dict[str, np.ndarray] = {}

    def take(self, name: str, shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
        """Return an uninitialised array backed by the named buffer, which earlier arrays of that name may share."""
        n_bytes = math.prod(shape) * np.dtype(dtype).itemsize
        if name not in self._memory or len(self._memory[name]) < n_bytes:
            memory = np.empty(n_bytes + _CACHE_LINE, np.uint8)
            self._memory[name] = memory[-memory.ctypes.data % _CACHE_LINE :]
        return np.ndarray(shape, dtype, self._memory[name])

    def copy(self, name: str, array: np.ndarray) -> np.ndarray:
        """Return a contiguous copy of ``array`` in the named buffer, overwriting its previous contents."""
        copy = self.take(name, array.shape, array.dtype)
        copy[:] = array
        return copy

    def copy_rows(self, name: str, matrix: np.ndarray) -> np.ndarray:
        """Like :meth:`copy`, but pad the rows so that each one is cache-line aligned."""
        n_rows, n_columns = matrix.shape
        padding = -n_columns % (_CACHE_LINE // matrix.itemsize)
        copy = self.take(name, (n_rows, n_columns + padding), matrix.dtype)[
            :, :n_columns
        ]
        copy[:] = matrix
        return copy


def as_strips(matrix: np.ndarray) -> np.ndarray:
    """Return a (strip, row, column) view of ``matrix``, with one strip if it is too wide or does not divide evenly.

    BLAS multiplies small matrices without copying, but first packs large ones into its own memory layout.
    """
    n_rows, n_columns = matrix.shape
    can_split = n_rows % _STRIP_ROWS == 0 and n_columns <= _MAX_STRIP_COLUMNS
    return matrix.reshape(-1, _STRIP_ROWS if can_split else n_rows, n_columns)


def multiply_strips(strips: np.ndarray, right: np.ndarray, out: np.ndarray) -> None:
    """Multiply a matrix returned by :func:`as_strips` by ``right`` and write the result to ``out``."""
    np.matmul(strips, right, out=out.reshape(*strips.shape[:2], -1))
