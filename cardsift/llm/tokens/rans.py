"""Static range asymmetric numeral systems (Duda 2013), with interleaved states (Giesen 2014).

Token i of a block is assigned to state i modulo the number of lanes. All lanes share one stream of
32-bit words and advance in lockstep, so NumPy can process a full row of tokens per step.
"""

from functools import cached_property

import numpy as np

PRECISION_BITS = 20
TOKENS_PER_LANE = 256
MAX_LANES = 4096

_TOTAL = 1 << PRECISION_BITS
_WORD_BITS = 32
_LOWEST_STATE = 1 << _WORD_BITS


class CorruptData(ValueError):
    """Raised when stored token data fails a checksum or length check."""


class FrequencyTable:
    """Token frequencies normalized to 2**PRECISION_BITS slots. Can be shared across blocks."""

    def __init__(self, frequencies: np.ndarray) -> None:
        self.frequencies = frequencies.astype(np.uint64)
        self._starts = np.cumsum(self.frequencies) - self.frequencies

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "FrequencyTable":
        """Normalize counts to the slot total, giving every observed id at least one slot."""
        is_present = counts > 0
        if not 0 < is_present.sum() <= _TOTAL:
            raise ValueError(f"a table needs between 1 and {_TOTAL} distinct ids")
        frequencies = counts * (_TOTAL - is_present.sum()) // counts.sum() + is_present
        frequencies[counts.argmax()] += _TOTAL - frequencies.sum()
        return cls(frequencies)

    def encode(self, ids: np.ndarray) -> bytes:
        """Encode `ids` as the final lane states (where decoding starts), then the word stream."""
        n_lanes = _lane_count(len(ids))
        states = np.full(n_lanes, _LOWEST_STATE, np.uint64)
        emitted = []
        for start in reversed(range(0, len(ids), n_lanes)):
            row = ids[start : start + n_lanes].astype(np.intp)
            state = states[: len(row)]
            frequency = self.frequencies[row]
            renorm_lanes = np.flatnonzero(state >> (64 - PRECISION_BITS) >= frequency)
            emitted.append(state[renorm_lanes].astype("<u4"))
            state[renorm_lanes] >>= _WORD_BITS
            quotient, remainder = np.divmod(state, frequency)
            state[:] = (quotient << PRECISION_BITS) + remainder + self._starts[row]
        return b"".join([states.astype("<u8"), *reversed(emitted)])

    def decode(self, encoded: bytes | memoryview, n_tokens: int) -> np.ndarray:
        n_lanes = _lane_count(n_tokens)
        states = np.frombuffer(encoded, "<u8", n_lanes).astype(np.uint64)
        words = np.frombuffer(encoded, "<u4", offset=8 * n_lanes)
        ids, n_read = np.empty(n_tokens, "<u4"), 0
        for start in range(0, n_tokens, n_lanes):
            state = states[: n_tokens - start]
            slot = state & (_TOTAL - 1)
            row = self._id_of_slot[slot.view(np.int64)]
            ids[start : start + n_lanes] = row
            row = row.astype(np.intp)
            state[:] = (
                self.frequencies[row] * (state >> PRECISION_BITS)
                + slot
                - self._starts[row]
            )
            renorm_lanes = np.flatnonzero(state < _LOWEST_STATE)
            if n_read + len(renorm_lanes) > len(words):
                raise CorruptData("the block ends too early")
            state[renorm_lanes] = (
                state[renorm_lanes] << _WORD_BITS
                | words[n_read : n_read + len(renorm_lanes)]
            )
            n_read += len(renorm_lanes)
        if n_read != len(words) or (states != _LOWEST_STATE).any():
            raise CorruptData("the block does not decode to its starting states")
        return ids

    @cached_property
    def _id_of_slot(self) -> np.ndarray:
        ids = np.arange(
            len(self.frequencies), dtype=np.min_scalar_type(len(self.frequencies))
        )
        return np.repeat(ids, self.frequencies.astype(np.intp))


def _lane_count(n_tokens: int) -> int:
    return min(max(n_tokens // TOKENS_PER_LANE, 1), MAX_LANES)
