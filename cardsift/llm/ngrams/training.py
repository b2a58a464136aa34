"""Count every n-gram of a corpus and store the counts as Bloom filter shards."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, octet_length

from cardsift.llm.ngrams.bloom import build_shard
from cardsift.llm.ngrams.keys import split_by_shard, is_unigram, compute_ngram_keys
from cardsift.llm.ngrams.packing import (
    pack_counts,
    pack_keys,
    unpack_counts,
    unpack_keys,
)
from cardsift.llm.workers import Batches, map_batches, iter_rows, slice_batches
from cardsift.sources.workspace import materialize

# The shard count scales with input size, which bounds the n-grams that a task holds in memory.
TEXT_BYTES_PER_SHARD = 8 * 2**20
_MERGE_THRESHOLD_KEYS = 2**21

Counts = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class NgramModel:
    shards: DataFrame
    """One materialized row per `bloom.BloomShard`."""
    n_shards: int
    size_bytes: int
    order: int
    n_documents: int
    n_tokens: int
    vocabulary_size: int


def train_model(
    docs_df: DataFrame, order: int = 2, text_bytes_per_shard: int = TEXT_BYTES_PER_SHARD
) -> NgramModel:
    """Train a model on all n-grams of up to `order` tokens in the `text` column, without pruning.

    Text is split on ASCII whitespace with A-Z lowercased, and each row gets one end token. Tokens
    are identified by 63-bit hashes. Null text is treated as empty, and rows are not deduplicated.
    Counts are pre-aggregated map-side, so even the most frequent n-gram adds few shuffle records.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    texts_df = docs_df.select("text")
    n_documents, text_bytes = texts_df.agg(
        count("*"), F.sum(octet_length("text"))
    ).first()
    n_shards = (text_bytes or 0) // text_bytes_per_shard + 1

    def count_ngrams(batches: Batches) -> Batches:
        key_batches = (
            compute_ngram_keys(batch["text"], order)[0]
            for batch in slice_batches(batches, "text")
        )
        for keys, counts in _merge_counts_in_batches(
            np.unique(keys, return_counts=True) for keys in key_batches
        ):
            shard_ids, key_slices = split_by_shard(keys, n_shards)
            columns = {
                "shard": shard_ids,
                "keys": [pack_keys(keys[key_slice]) for key_slice in key_slices],
                "counts": [pack_counts(counts[key_slice]) for key_slice in key_slices],
            }
            yield pa.record_batch(columns)

    def build_shards(batches: Batches) -> Batches:
        for shard_id, rows in groupby(
            iter_rows(slice_batches(batches, "keys")), itemgetter(0)
        ):
            partial_counts = (
                (unpack_keys(keys), unpack_counts(counts)) for _, keys, counts in rows
            )
            keys, counts = np.empty(0, np.uint64), np.empty(0, np.int64)
            for batch_counts in _merge_counts_in_batches(partial_counts):
                keys, counts = _merged([(keys, counts), batch_counts])
            totals = {"n_tokens": int(counts[is_unigram(keys)].sum())}
            yield pa.RecordBatch.from_pylist(
                [build_shard(shard_id, keys, counts)._asdict() | totals]
            )

    counts_df = map_batches(
        texts_df, count_ngrams, "shard bigint, keys binary, counts binary"
    )
    schema = "shard bigint, filter_words bigint, vocabulary bigint, content binary, n_tokens bigint"
    by_shard_df = counts_df.repartition("shard").sortWithinPartitions("shard")
    shards_df = materialize(map_batches(by_shard_df, build_shards, schema))
    totals = shards_df.agg(
        *map(F.sum, ("n_tokens", "vocabulary", "filter_words"))
    ).first()
    n_tokens, vocab_size, filter_words = (total or 0 for total in totals)
    size_bytes = 8 * (filter_words + 2 * vocab_size)
    return NgramModel(
        shards_df.drop("n_tokens"),
        n_shards,
        size_bytes,
        order,
        n_documents,
        n_tokens,
        vocab_size,
    )


def _merge_counts_in_batches(partial_counts: Iterable[Counts]) -> Iterator[Counts]:
    """Buffer and merge partial counts, flushing at a fixed number of keys to bound memory use."""
    buffer, n_buffered_keys = [], 0
    for partial in partial_counts:
        buffer.append(partial)
        n_buffered_keys += len(partial[0])
        if n_buffered_keys >= _MERGE_THRESHOLD_KEYS:
            yield _merged(buffer)
            buffer, n_buffered_keys = [], 0
    if buffer:
        yield _merged(buffer)


def _merged(partial_counts: list[Counts]) -> Counts:
    keys, counts = (np.concatenate(column) for column in zip(*partial_counts))
    sort_idx = np.argsort(keys, kind="stable")
    keys = keys[sort_idx]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[starts], np.add.reduceat(counts[sort_idx], starts)
