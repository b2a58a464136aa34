"""Tokenise text word by word, caching the token ids of each distinct word.

Subword tokenizers never merge across certain boundaries, such as the space before a word. The spans
between those boundaries (pre-tokens, called units here) repeat frequently, so caching their ids
gives identical results and is many times faster than tokenising every text from scratch.
"""

import os
from array import array
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cardsift.llm.buffers import StringArrayBuilder, build_binary_array, flatten_strings
from cardsift.llm.hashing import hash_strings

SPACE = 0x20

# A worker clears its cache once the cached units and their ids exceed this size.
MAX_CACHE_BYTES = 128 * 2**20
_INITIAL_CACHE_SLOTS = 2**16


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"]) / name)


class UnitEncoder:
    """Encoder that splits text into units and caches the token ids of each unit.

    `find_boundaries` returns a mask of the bytes that may start a unit. `encode_units` returns the
    ids of each unit packed as uint32 bytes.
    """

    def __init__(
        self,
        find_boundaries: Callable[[np.ndarray], np.ndarray],
        encode_units: Callable[[pa.Array], pa.Array],
    ) -> None:
        self._may_cut = find_boundaries
        self._encode_units = encode_units
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids of all texts and their offsets. Null is treated as empty."""
        if self._units.nbytes + self._ids.nbytes > MAX_CACHE_BYTES:
            self._forget()
        content, offsets = flatten_strings(texts.fill_null(""))
        is_boundary = np.append(self._may_cut(content), True)
        is_boundary[offsets] = True
        unit_offsets = np.flatnonzero(is_boundary)
        units = build_binary_array(content, unit_offsets).dictionary_encode()
        entries = self._entries_of(units.dictionary)
        ids, id_offsets = flatten_strings(self._ids.take(entries).take(units.indices))
        return (
            ids.view(np.uint32),
            id_offsets[np.searchsorted(unit_offsets, offsets)] // 4,
        )

    def _entries_of(self, units: pa.Array) -> np.ndarray:
        """Return the cache entry index of each unit, encoding and inserting any cache misses.

        The hash selects a candidate entry, and a byte comparison rules out collisions.
        """
        if 2 * len(self._units) > len(self._entry_of_slot):
            self._grow()
        slots = self._slots_of(units)
        entries = self._entry_of_slot[slots]
        misses = pc.indices_nonzero(
            pc.not_equal(self._units.take(entries), units)
        ).to_numpy()
        if len(misses):
            uncached_units = units.take(misses)
            self._ids.extend(self._encode_units(uncached_units))
            entries[misses] = self._entry_of_slot[slots[misses]] = len(
                self._units
            ) + np.arange(len(misses))
            self._units.extend(uncached_units)
        return entries

    def _slots_of(self, units: pa.Array) -> np.ndarray:
        return (hash_strings(units) & np.uint64(len(self._entry_of_slot) - 1)).view(
            np.int64
        )

    def _grow(self) -> None:
        """Resize and rehash the table. Sizing it by unit count avoids wasting worker memory."""
        self._entry_of_slot = np.zeros(2 << len(self._units).bit_length(), np.int32)
        for start in range(0, len(self._units), _INITIAL_CACHE_SLOTS):
            entries = np.arange(
                start, min(start + _INITIAL_CACHE_SLOTS, len(self._units))
            )
            self._entry_of_slot[self._slots_of(self._units.take(entries))] = entries

    def _forget(self) -> None:
        """Reset the cache so that all slots point to entry 0, an empty sentinel with no ids."""
        self._entry_of_slot = np.zeros(_INITIAL_CACHE_SLOTS, np.int32)
        self._units, self._ids = StringArrayBuilder(), StringArrayBuilder()
        for builder in (self._units, self._ids):
            builder.extend(pa.array([b""]))


def pack_ids(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()
