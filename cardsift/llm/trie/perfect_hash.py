"""A minimal perfect hash function that maps n distinct digests to slots 0 to n - 1.

Based on Limasset et al., "Fast and Scalable Minimal Perfect Hashing for Massive Key Sets" (2017).
Digests are hashed into a bit array. Those without a collision set their bit, and the rest are
rehashed into a smaller array at the next level. A digest's slot is the rank of its bit, i.e. the
number of set bits before it.
"""

import numpy as np

from cardsift.llm.buffers import lengths_to_offsets
from cardsift.llm.hashing import extend

_BITS_PER_DIGEST = 2


class PerfectHash:
    """Minimal perfect hash over rows of two uint64 values. `digests` holds each slot's key."""

    def __init__(self, digests: np.ndarray) -> None:
        """Assign a slot to each distinct digest."""
        remaining = distinct = _deduplicate_digests(digests)
        self._levels: list[tuple[np.ndarray, np.ndarray]] = []
        while len(remaining):
            n_bits = 64 * (len(remaining) * _BITS_PER_DIGEST // 64 + 1)
            positions = _cells(remaining, len(self._levels), n_bits)
            is_unique = np.bincount(positions, minlength=n_bits) == 1
            words = np.packbits(is_unique, bitorder="little").view("<u8")
            rank_offsets = (
                len(distinct)
                - len(remaining)
                + lengths_to_offsets(np.bitwise_count(words))
            )
            self._levels.append((words, rank_offsets))
            remaining = remaining[~is_unique[positions]]
        self.digests = np.empty_like(distinct)
        self.digests[self._unverified_slots(distinct)] = distinct

    def __len__(self) -> int:
        return len(self.digests)

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """Return each digest's slot. Unknown digests raise `KeyError`, even on a slot collision."""
        slots = self._unverified_slots(digests)
        if (slots < 0).any() or (self.digests[slots] != digests).any():
            raise KeyError("a digest is not in the table")
        return slots

    def _unverified_slots(self, digests: np.ndarray) -> np.ndarray:
        slots = np.full(len(digests), -1)
        unresolved = np.arange(len(digests))
        for level, (words, rank_offsets) in enumerate(self._levels):
            word, bit = np.divmod(
                _cells(digests[unresolved], level, 64 * len(words)), 64
            )
            mask = np.uint64(1) << bit.view(np.uint64)
            found = words[word] & mask > 0
            rank = rank_offsets[word] + np.bitwise_count(
                words[word] & (mask - np.uint64(1))
            )
            slots[unresolved[found]] = rank[found]
            unresolved = unresolved[~found]
        return slots


def _deduplicate_digests(digests: np.ndarray) -> np.ndarray:
    sorted_digests = digests[np.lexsort(digests.T)]
    is_first = np.ones(len(sorted_digests), bool)
    is_first[1:] = (sorted_digests[1:] != sorted_digests[:-1]).any(axis=1)
    return sorted_digests[is_first]


def _cells(digests: np.ndarray, level: int, n_bits: int) -> np.ndarray:
    hashes = extend(extend(digests[:, 0], np.uint64(level)), digests[:, 1])
    return (extend(hashes, np.uint64(level)) % np.uint64(n_bits)).view(np.int64)
