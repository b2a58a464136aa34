"""Index the earlier occurrences of each word that share the same preceding context.

A run needs several consecutive matches, so an occurrence of 'the' in a different context can never
contribute. Excluding such occurrences keeps the diagonals sparse. Words and contexts are
dictionary-encoded, so hash collisions cannot cause false matches.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa


class OccurrenceIndex:
    """Occurrence lists for a sequence of ids, looking back fewer than `window_size` positions."""

    def __init__(self, items: np.ndarray, window_size: int) -> None:
        self.items = items
        self.places = np.argsort(items, kind="stable")
        self.ranks = np.empty(len(items), np.int64)
        self.ranks[self.places] = np.arange(len(items))
        sort_keys = items[self.places].astype(np.int64) << 32 | self.places
        window_starts = np.searchsorted(
            sort_keys, sort_keys - min(window_size, len(items)), side="right"
        )
        self.n_earlier = self.ranks - window_starts[self.ranks]


class MismatchIndex:
    """Finds earlier occurrences with a different neighbour (left if `side` is -1, otherwise right).

    Consecutive occurrences with the same neighbour are skipped as one group. A word in a long run
    has many of these, so skipping them makes it no more expensive than any other word.
    """

    def __init__(self, occurrences: OccurrenceIndex, side: int) -> None:
        positions = occurrences.places
        neighbours = np.append(occurrences.items, -1)[positions + side]
        is_group_start = np.diff(neighbours, prepend=neighbours[0]) != 0
        group_starts = np.maximum.accumulate(is_group_start * np.arange(len(positions)))
        # Scalar indexing is much faster on a memoryview than on a NumPy array.
        self._neighbours = neighbours.data
        self._stretch_starts = group_starts.data
        self._places = positions.data
        self._ranks = occurrences.ranks.data
        self._n_earlier = occurrences.n_earlier.data

    def lags(self, position: int) -> list[int]:
        """Return the lags of the mismatched occurrences of the item at `position`, ascending."""
        rank = self._ranks[position]
        neighbour = self._neighbours[rank]
        min_rank = rank - self._n_earlier[position]
        mismatch_lags = []
        while rank >= min_rank:
            if self._neighbours[rank] == neighbour:
                rank = self._stretch_starts[rank]
            else:
                mismatch_lags.append(position - self._places[rank])
            rank -= 1
        return mismatch_lags


def iter_context_ids(
    words: Sequence[bytes], lengths: Iterable[int]
) -> Iterator[np.ndarray]:
    """For each of the ascending `lengths`, yield the ids of all word n-grams of that length.

    Identical n-grams share an id. Stops early at a length where no n-gram repeats.
    """
    ids = _dictionary_encode(pa.array(words, pa.large_binary()))
    current_length = 1
    for length in lengths:
        while current_length < length:
            step = min(current_length, length - current_length)
            ids = longer(ids, step)
            current_length = current_length + step
            if ids.max() + 1 == len(ids):
                return
        yield ids


def longer(ids: np.ndarray, step: int) -> np.ndarray:
    """Combine n-gram ids into the ids of the n-grams that are `step` words longer."""
    return _dictionary_encode(pa.array(ids[:-step].astype(np.int64) << 32 | ids[step:]))


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy()
