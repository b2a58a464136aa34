"""Vectorized 64-bit hashing of words and word sequences."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from cardsift.llm.buffers import flatten_strings

# Multipliers from the SplitMix64 generator.
_HASH_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)

# Words up to this length use the vectorized path, which hashes eight bytes at a time.
_LONG_WORD_BYTES = 32
_BYTE_MASKS = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words in order, and the word count of each text.

    Texts are ASCII-lowercased and split on ASCII whitespace. A null text has no words.
    """
    data, offsets = flatten_strings(pc.ascii_lower(texts.fill_null("")))
    # Insert a space before each text, and pad the end so that eight-byte reads stay in bounds.
    padded = np.insert(data, np.append(offsets, np.full(7, len(data))), ord(" "))
    is_space = (padded == ord(" ")) | (
        padded - np.uint8(ord("\t")) <= ord("\r") - ord("\t")
    )
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
    starts = boundaries[::2].copy()
    lengths = boundaries[1::2] - boundaries[::2]
    word_counts = np.diff(np.searchsorted(starts, offsets + np.arange(len(offsets))))
    return _hash_spans(padded, starts, lengths), word_counts


def hash_strings(strings: pa.Array) -> np.ndarray:
    data, offsets = flatten_strings(strings)
    return _hash_spans(np.pad(data, (0, 8)), offsets[:-1], np.diff(offsets))


def _hash_spans(
    padded: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    hashes = extend(
        lengths.view(np.uint64),
        uint64_view[starts] & _BYTE_MASKS[np.minimum(lengths, 8)],
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining_bytes = lengths[pending] - offset
        chunks = (
            uint64_view[starts[pending] + offset]
            & _BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        hashes[pending] = extend(hashes[pending], chunks)
        pending = pending[remaining_bytes > 8]
    for i in pending:
        hashes[i] = xxh3_64_intdigest(padded[starts[i] : starts[i] + lengths[i]])
    return extend(hashes, _HASH_STEP)


def extend(sequence_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Combine each sequence hash with the hash of the next word."""
    mixed = sequence_hashes * _HASH_STEP
    mixed ^= mixed >> np.uint64(32)
    mixed += word_hashes
    mixed *= _MIX_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    return mixed


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values; much faster than `np.unique` on short arrays."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_first[1:])
    return sorted_values[is_first]
