"""Compute 64-bit SimHash fingerprints as the bitwise majority of a text's shingle hashes."""

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from cardsift.llm.expressions import text_or_empty
from cardsift.llm.workers import Batches, map_batches, slice_batches

SEED = 42

# Process long texts in chunks of about this size to avoid holding all their words in memory.
STRETCH_BYTES = 2**18

_WHITESPACE_OR_END_PATTERN = re.compile(rb"\s|\Z")


def fingerprint_documents(
    docs: DataFrame, width: int = 5, seed: int = SEED
) -> DataFrame:
    """Return `doc_id` and the signed 64-bit `fingerprint` of the full `text` for each row.

    A shingle is `width` words, ASCII-lowercased and joined by single spaces; a shorter text forms
    one shingle. Shingles are hashed with XXH64 and weighted by frequency, and ties give a 0 bit.
    Null text and text without words get fingerprint 0. Null and duplicate ids pass through, and
    other columns are ignored.
    """
    if width < 1:
        raise ValueError("a shingle needs at least one word")

    def fingerprint_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text"):
            values = (
                fingerprint(text, width, seed) for text in batch["text"].to_pylist()
            )
            fingerprints = np.fromiter(values, np.int64, len(batch))
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "fingerprint": fingerprints}
            )

    doc_id = col("doc_id").cast("bigint")
    text = text_or_empty("text").cast("binary")
    input_df = docs.select(doc_id.alias("doc_id"), text.alias("text"))
    return map_batches(
        input_df, fingerprint_batches, "doc_id bigint, fingerprint bigint"
    )


def fingerprint(text: bytes, width: int, seed: int = SEED) -> int:
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for shingles in _iter_shingle_chunks(text, width):
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(seed)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles), "little", signed=True
    )


def _iter_shingle_chunks(text: bytes, width: int) -> Iterator[Iterator[bytes]]:
    """Yield shingles one chunk at a time. `bytes.lower` and `bytes.split` only handle ASCII."""
    start, n_words, words = 0, 0, []
    while start < len(text):
        stop = _WHITESPACE_OR_END_PATTERN.search(
            text, min(start + STRETCH_BYTES, len(text))
        ).end()
        chunk_words = text[start:stop].lower().split()
        words = words[max(len(words) - width + 1, 0) :] + chunk_words
        start, n_words = stop, n_words + len(chunk_words)
        yield map(b" ".join, zip(*(words[offset:] for offset in range(width))))
    if 0 < n_words < width:
        yield iter([b" ".join(words)])
