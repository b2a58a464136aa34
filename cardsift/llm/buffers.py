"""Flat buffers with offsets, for passing strings and lists between Arrow and NumPy."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def flatten_strings(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of a string array, which must have no nulls."""
    values = values.cast(pa.large_binary())
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of `flatten_strings`."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class StringArrayBuilder:
    """A growable array of byte strings with cheap appends and cheap conversion to Arrow."""

    def __init__(self) -> None:
        self._content = np.empty(0, np.uint8)
        self._offsets = np.zeros(1, np.int64)
        self._count = 0

    def __len__(self) -> int:
        return self._count

    @property
    def nbytes(self) -> int:
        return int(self._offsets[self._count]) + 8 * self._count

    def extend(self, strings: pa.Array) -> None:
        data, offsets = flatten_strings(strings)
        used_bytes = self._offsets[self._count]
        self._content = _write_to_buffer(self._content, used_bytes, data)
        self._offsets = _write_to_buffer(
            self._offsets, self._count, used_bytes + offsets
        )
        self._count += len(strings)

    def take(self, indices: np.ndarray) -> pa.Array:
        return build_binary_array(self._content, self._offsets[: self._count + 1]).take(
            indices
        )


def _write_to_buffer(buffer: np.ndarray, start: int, values: np.ndarray) -> np.ndarray:
    if start + len(values) > len(buffer):
        resized = np.empty(2 * (start + len(values)), buffer.dtype)
        resized[:start] = buffer[:start]
        buffer = resized
    buffer[start : start + len(values)] = values
    return buffer
