"""Word shingling, and a global shingle ordering that sorts rare shingles first."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from cardsift.llm.buffers import lengths_to_offsets
from cardsift.llm.hashing import distinct, extend, hash_words
from cardsift.llm.workers import Batches, map_batches, slice_batches

# Words and shingles are each counted in 2**SLOT_BITS hash slots, regardless of corpus size.
SLOT_BITS = 21
_NUM_STRIPES = 64
_NUM_PARTIAL_SUMS = 8


@dataclass(frozen=True)
class ShingleBatch:
    """The concatenated shingles of a batch of texts, including duplicates."""

    words: np.ndarray
    hashes: np.ndarray
    first_words: np.ndarray
    widths: np.ndarray
    bounds: np.ndarray

    def sets(self, values: np.ndarray | None = None) -> Iterator[np.ndarray]:
        """Yield each text's sorted, distinct per-shingle `values` (by default, the hashes)."""
        values = self.hashes if values is None else values
        return (
            distinct(values[start:stop])
            for start, stop in zip(self.bounds, self.bounds[1:])
        )


def shingle(texts: pa.Array, width: int) -> ShingleBatch:
    """Hash `width`-word shingles. A shorter text yields one shingle, or none if it has no words."""
    words, lengths = hash_words(texts)
    counts = np.where(lengths > 0, np.maximum(lengths - width + 1, 1), 0)
    bounds = lengths_to_offsets(counts)
    first_words = np.arange(bounds[-1]) + np.repeat(
        lengths_to_offsets(lengths)[:-1] - bounds[:-1], counts
    )
    widths = np.repeat(np.minimum(lengths, width), counts)
    hashes = np.empty(len(first_words), np.uint64)
    ngram_hashes = words
    for size in range(1, width + 1):
        if size > 1:
            ngram_hashes = extend(ngram_hashes[:-1], words[size - 1 :])
        indices = np.flatnonzero(widths == size)
        hashes[indices] = ngram_hashes[first_words[indices]]
    return ShingleBatch(words, hashes, first_words, widths, bounds)


@dataclass(frozen=True)
class ShingleFrequencyOrder:
    """Orders shingles by frequency, breaking ties by the frequency of their words.

    The ordering does not affect which documents match. A good one avoids comparing unrelated
    documents, even when they share a licence, a menu or a long quotation.
    """

    word_levels: np.ndarray
    shingle_levels: np.ndarray

    def keys(self, shingle_batch: ShingleBatch) -> np.ndarray:
        """Return an integer sort key for each shingle that depends only on the shingle itself."""
        cumulative_levels = lengths_to_offsets(
            self.word_levels[_hash_to_slots(shingle_batch.words)]
        )
        word_level_sums = (
            cumulative_levels[shingle_batch.first_words + shingle_batch.widths]
            - cumulative_levels[shingle_batch.first_words]
        )
        rank = (
            self.shingle_levels[_hash_to_slots(shingle_batch.hashes)].astype(np.int64)
            << 9
        )
        rank |= np.minimum(word_level_sums, 2**9 - 1)
        return rank << 48 | (shingle_batch.hashes & np.uint64(2**48 - 1)).view(np.int64)


def fit_frequency_order(texts_df: DataFrame, width: int) -> ShingleFrequencyOrder:
    """Fit the ordering by counting the `text` column's words and shingles in fixed-size tables."""

    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros((2, 2**SLOT_BITS), np.int64)
        for batch in slice_batches(batches, "text"):
            shingle_batch = shingle(batch["text"], width)
            np.add.at(counts[0], _hash_to_slots(shingle_batch.words), 1)
            np.add.at(counts[1], _hash_to_slots(shingle_batch.hashes), 1)
        yield _stripes_to_batch(dict(enumerate(counts.reshape(_NUM_STRIPES, -1))))

    def merge_counts(batches: Batches) -> Batches:
        yield _stripes_to_batch(_sum_stripe_counts(batches))

    schema = "stripe int, counts binary"
    counts_df = map_batches(texts_df.select("text"), count_partition, schema)
    salted_df = counts_df.withColumn("part", spark_partition_id() % _NUM_PARTIAL_SUMS)
    partial_sums_df = map_batches(
        salted_df.repartition("stripe", "part"), merge_counts, schema
    )
    stripes = _sum_stripe_counts(
        map_batches(partial_sums_df.repartition("stripe"), merge_counts, schema)
        .toArrow()
        .to_batches()
    )
    counts = np.zeros((_NUM_STRIPES, 2 * 2**SLOT_BITS // _NUM_STRIPES), np.int64)
    for stripe, values in stripes.items():
        counts[stripe] = values
    word_counts, shingle_counts = counts.reshape(2, -1)
    # Many shingles collide in each slot, so only counts well above the median are significant.
    median_count = np.median(shingle_counts)
    excess = np.maximum(
        shingle_counts - median_count - 3 * np.sqrt(median_count) - 1, 0
    )
    return ShingleFrequencyOrder(
        (2 * np.log2(1 + word_counts)).astype(np.uint8),
        np.ceil(np.log2(1 + excess)).astype(np.uint8),
    )


def _hash_to_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - SLOT_BITS)).view(np.int64)


def _stripes_to_batch(stripes: dict[int, np.ndarray]) -> pa.RecordBatch:
    compressed = [
        pa.compress(counts, "zstd", asbytes=True) for counts in stripes.values()
    ]
    return pa.record_batch(
        {
            "stripe": pa.array(stripes.keys(), pa.int32()),
            "counts": pa.array(compressed, pa.binary()),
        }
    )


def _sum_stripe_counts(batches: Batches) -> dict[int, np.ndarray]:
    stripe_bytes = 2 * 2**SLOT_BITS // _NUM_STRIPES * 8
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for stripe, compressed in zip(batch["stripe"].to_pylist(), batch["counts"]):
            counts = np.frombuffer(
                pa.decompress(compressed.as_buffer(), stripe_bytes, "zstd"), np.int64
            )
            sums[stripe] = sums.get(stripe, 0) + counts
    return sums
