"""Scan a text in a single left-to-right pass, emitting each run as soon as it ends.

The diagonal for a lag holds the matches between each word and the word `lag` positions earlier.
Only diagonals that match at the current word are active. Each earlier occurrence of that word
extends one diagonal, and any that are not extended end. A diagonal that is long enough when it ends
is a run. All active diagonals grow at the same rate, so they share a single increment counter.

A run needs at least as many matches as its lag, so more distant occurrences must share a longer
context to be relevant. Lags are grouped into a few bands, each with its own context length, which
keeps the diagonals sparse even for a text with only two distinct words.
"""

import heapq
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

from cardsift.llm.periodic.occurrences import (
    MismatchIndex,
    OccurrenceIndex,
    longer,
    iter_context_ids,
)

# Ratio of a band's upper lag bound to its context length.
BAND_RATIO = 64


class Run(NamedTuple):
    start: int
    length: int
    period: int


class _PeriodBand(NamedTuple):
    """Periods in the range [`least`, `reach`), whose runs match `context` consecutive words."""

    least: int
    reach: int
    context: int


class _DiagonalMatchCounts:
    """Tracks the match count of each active lag."""

    def __init__(self) -> None:
        self._increments = 0
        self._missed: dict[int, int] = {}

    def begin(self, lags: Iterable[int]) -> None:
        self._missed.update(dict.fromkeys(lags, self._increments))

    def increment(self, words: int) -> None:
        """Add `words` matches to every active lag."""
        self._increments += words

    def end(self, lag: int) -> int:
        return self._increments - self._missed.pop(lag)


def scan(words: Sequence[bytes], min_length: int, min_repeats: int) -> Iterator[Run]:
    """Yield the maximal runs, each with its smallest period, ordered by end position.

    Runtime is roughly linear in the text length, however repetitive the text is.
    """
    if len(words) < min_length:
        return
    bands = list(_iter_bands(len(words), min_length - min_length // min_repeats))
    context_ids_by_band = iter_context_ids(words, (band.context for band in bands))
    runs_by_band = (
        _scan_band(context_ids, band, min_length, min_repeats)
        for band, context_ids in zip(bands, context_ids_by_band)
    )
    yield from heapq.merge(*runs_by_band, key=lambda run: run.start + run.length)


def _iter_bands(n_words: int, min_matches: int) -> Iterator[_PeriodBand]:
    band = _PeriodBand(1, BAND_RATIO * min_matches, min_matches)
    while 2 * band.least <= n_words:
        yield band
        band = _PeriodBand(band.reach, BAND_RATIO * band.reach, band.reach)


def _scan_band(
    context_ids: np.ndarray, band: _PeriodBand, min_length: int, min_repeats: int
) -> Iterator[Run]:
    """Yield the band's runs. Smaller lags are also tracked, to exclude spans they already cover."""
    occurrences = OccurrenceIndex(context_ids, band.reach)
    if not occurrences.n_earlier.any():
        return
    left_mismatches = MismatchIndex(occurrences, -1)
    right_mismatches = MismatchIndex(occurrences, 1)
    match_counts = _DiagonalMatchCounts()
    prev_position = 0
    for position in _find_diagonal_boundaries(context_ids, occurrences, band.reach):
        match_counts.begin(left_mismatches.lags(prev_position))
        match_counts.increment(position - prev_position)
        end, max_length = position + band.context - 1, 0
        for lag in right_mismatches.lags(position - 1):
            length = match_counts.end(lag) + band.context - 1 + lag
            # Skip spans already covered by a smaller lag, since they have that smaller period.
            if length > max_length:
                max_length = length
                if lag >= band.least and length >= max(min_length, min_repeats * lag):
                    yield Run(end - length, length, lag)
        prev_position = position


def _find_diagonal_boundaries(
    context_ids: np.ndarray, occurrences: OccurrenceIndex, window_size: int
) -> list[int]:
    """Return the positions where a diagonal starts or ends, followed by the end of the text.

    All other words extend exactly the active diagonals, so they can be counted in bulk.
    """
    counts = occurrences.n_earlier
    extended_counts = OccurrenceIndex(longer(context_ids, 1), window_size).n_earlier
    is_boundary = (counts[1:] != extended_counts) | (counts[:-1] != extended_counts)
    return [*(np.flatnonzero(is_boundary) + 1).tolist(), len(context_ids)]
