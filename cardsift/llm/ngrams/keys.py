"""Hash n-grams to 64-bit keys. Unigram keys are odd and all higher-order keys are even."""

import numpy as np
import pyarrow as pa

from cardsift.llm.buffers import lengths_to_offsets
from cardsift.llm.hashing import extend, hash_words

_END_TOKEN_HASH = np.uint64(0x5BD1E9955BD1E995)
_START_TOKEN_HASH = np.uint64(0xC6A4A7935BD1E994)
_ONE = np.uint64(1)


def compute_ngram_keys(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram key matrix and the token offsets of the text boundaries.

    Row n holds the key of the (n + 1)-gram ending at each token. Each text is tokenized into its
    words plus one end token, and is left-padded with start tokens for context.
    """
    word_hashes, lengths = hash_words(texts)
    offsets = lengths_to_offsets(lengths + 1)
    keys = np.empty((order, offsets[-1]), np.uint64)
    keys[0] = (
        np.insert(word_hashes, lengths_to_offsets(lengths)[1:], _END_TOKEN_HASH) | _ONE
    )
    for row in range(1, order):
        keys[row] = (
            extend(previous(keys[row - 1], offsets, _START_TOKEN_HASH + row), keys[0])
            & ~_ONE
        )
    return keys, offsets


def previous(values: np.ndarray, offsets: np.ndarray, fill_value: float) -> np.ndarray:
    """Lag `values` by one token within each text, using `fill_value` for the first token."""
    shifted = np.roll(values, 1)
    shifted[offsets[:-1]] = fill_value
    return shifted


def is_unigram(keys: np.ndarray) -> np.ndarray:
    return (keys & _ONE).astype(bool)


def get_shard_ids(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Range-partition keys into equal-width shards, so sorted keys are also sorted by shard."""
    return ((keys >> 32) * np.uint64(n_shards) >> 32).astype(np.int64)


def split_by_shard(keys: np.ndarray, n_shards: int) -> tuple[np.ndarray, list[slice]]:
    """Return the distinct shard ids of the sorted `keys`, and the slice of keys in each shard."""
    shard_ids = get_shard_ids(keys, n_shards)
    starts = np.flatnonzero(np.diff(shard_ids, prepend=-1))
    return shard_ids[starts], list(map(slice, starts, [*starts[1:], len(keys)]))
