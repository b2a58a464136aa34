"""A sharded log-frequency Bloom filter (Talbot and Osborne 2007).

Each count is quantised down to a level on a logarithmic scale, and its key is inserted once per
level up to that one. A lookup probes successive levels until the first miss. Levels are therefore
never underestimated, and the probability of an overestimate decays geometrically with each level.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from cardsift.llm.buffers import lengths_to_offsets
from cardsift.llm.hashing import extend
from cardsift.llm.ngrams.keys import split_by_shard, is_unigram, get_shard_ids

# All bits of an entry are set in one 64-bit word, giving a false positive rate of about 1 in 200.
BITS_PER_ENTRY = 16
NUM_HASHES = 5

LEVEL_BASE = 1.5
_LEVEL_LOWER_BOUNDS = np.unique(np.ceil(LEVEL_BASE ** np.arange(100)))
ESTIMATED_COUNT_BY_LEVEL = np.concatenate(
    [[0], np.sqrt(_LEVEL_LOWER_BOUNDS[:-1] * (_LEVEL_LOWER_BOUNDS[1:] - 1))]
)
"""Estimated count for each level: the geometric mean of its lower and upper bounds."""


class BloomShard(NamedTuple):
    """One key range. `content` holds the filter, the unigram keys and then their exact counts."""

    shard: int
    filter_words: int
    vocabulary: int
    content: bytes


def build_shard(shard_id: int, keys: np.ndarray, counts: np.ndarray) -> BloomShard:
    """Build a shard from sorted, distinct keys and their counts."""
    levels = quantise_counts(counts)
    words = np.zeros(levels.sum() * BITS_PER_ENTRY // 64 + 1, np.uint64)
    remaining_keys = keys
    for level in range(1, levels.max() + 1):
        word_idx, masks = _compute_filter_bits(
            remaining_keys, level, np.uint64(len(words))
        )
        np.bitwise_or.at(words, word_idx, masks)
        remaining_keys = remaining_keys[levels > level]
        levels = levels[levels > level]
    unigram_mask = is_unigram(keys)
    return BloomShard(
        shard_id,
        len(words),
        int(unigram_mask.sum()),
        b"".join([words, keys[unigram_mask], counts[unigram_mask]]),
    )


def quantise_counts(counts: np.ndarray) -> np.ndarray:
    return np.searchsorted(_LEVEL_LOWER_BOUNDS, counts, side="right")


class CountStore:
    """Vectorised lookups of sorted keys against shards stored contiguously in `words`.

    `layout` lists the first three fields of each `BloomShard`, in storage order.
    """

    def __init__(
        self, words: np.ndarray, layout: Sequence[Sequence[int]], n_shards: int
    ) -> None:
        self._words, self._n_shards = words, n_shards
        # Append a sentinel shard past the key range so that lookups need no bounds checks.
        shard_ids, filter_sizes, vocab_sizes = np.array([*layout, (n_shards, 0, 0)]).T
        order = np.argsort(shard_ids)
        starts = lengths_to_offsets(filter_sizes + 2 * vocab_sizes)
        self._numbers = shard_ids[order]
        self._starts = starts[order]
        self._sizes = filter_sizes[order]
        self._vocabularies = vocab_sizes[order]

    @classmethod
    def of(cls, shard: BloomShard, n_shards: int) -> "CountStore":
        return cls(np.frombuffer(shard.content, np.uint64), [shard[:3]], n_shards)

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's level using repeated membership probes, or 0 if it is not found."""
        shard_ids = get_shard_ids(keys, self._n_shards)
        shard_idx = np.searchsorted(self._numbers, shard_ids)
        key_levels = np.zeros(len(keys), np.uint8)
        active_idx = np.flatnonzero(self._numbers[shard_idx] == shard_ids)
        for level in range(1, len(ESTIMATED_COUNT_BY_LEVEL)):
            if not len(active_idx):
                break
            active_shard_idx = shard_idx[active_idx]
            word_idx, masks = _compute_filter_bits(
                keys[active_idx], level, self._sizes[active_shard_idx].view(np.uint64)
            )
            active_idx = active_idx[
                self._words[self._starts[active_shard_idx] + word_idx] & masks == masks
            ]
            key_levels[active_idx] = level
        return key_levels

    def exact_counts(self, tokens: np.ndarray) -> np.ndarray:
        token_counts = np.zeros(len(tokens), np.int64)
        for shard_id, key_slice in zip(*split_by_shard(tokens, self._n_shards)):
            shard_idx = np.searchsorted(self._numbers, shard_id)
            if self._numbers[shard_idx] == shard_id and self._vocabularies[shard_idx]:
                after_filter = self._words[
                    self._starts[shard_idx] + self._sizes[shard_idx] :
                ]
                vocab, counts = after_filter[
                    : 2 * self._vocabularies[shard_idx]
                ].reshape(2, -1)
                vocab_idx = np.searchsorted(vocab[:-1], tokens[key_slice])
                token_counts[key_slice] = np.where(
                    vocab[vocab_idx] == tokens[key_slice], counts[vocab_idx], 0
                )
        return token_counts


def _compute_filter_bits(
    keys: np.ndarray, level: int, n_words: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the filter word index and bit mask for each key at the given level."""
    hashes = extend(keys, np.uint64(level))
    masks = np.zeros(len(keys), np.uint64)
    for hash_idx in range(NUM_HASHES):
        masks |= np.uint64(1) << (hashes >> 6 * hash_idx & 63)
    return ((hashes >> 32) * n_words >> 32).view(np.int64), masks
