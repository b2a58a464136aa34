"""Serialize keys and counts in a format that compresses well in Spark's shuffle.

Integers are written one byte plane at a time, so their high bytes form long runs of zeros.
"""

import numpy as np


def pack_counts(counts: np.ndarray) -> bytes:
    return np.ascontiguousarray(counts).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack_counts(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).ravel().view(np.int64)


def pack_keys(keys: np.ndarray) -> bytes:
    """Serialize sorted keys using delta encoding."""
    return pack_counts(np.diff(keys, prepend=np.uint64(0)))


def unpack_keys(packed: bytes) -> np.ndarray:
    return unpack_counts(packed).view(np.uint64).cumsum()
