"""Score texts with an n-gram model.

A model within the broadcast threshold is sent to every executor as a single file, which its workers
memory-map and share. A larger model stays distributed: keys are shuffled to its shards and the
results are shuffled back. Both strategies probe the same filter and produce identical scores.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cardsift.llm.hashing import distinct
from cardsift.llm.ngrams.bloom import (
    ESTIMATED_COUNT_BY_LEVEL,
    CountStore,
    BloomShard,
    quantise_counts,
)
from cardsift.llm.ngrams.keys import (
    split_by_shard,
    is_unigram,
    compute_ngram_keys,
    previous,
)
from cardsift.llm.ngrams.packing import (
    pack_counts,
    pack_keys,
    unpack_counts,
    unpack_keys,
)
from cardsift.llm.ngrams.training import NgramModel
from cardsift.llm.workers import (
    Batches,
    broadcast_file,
    map_batches,
    iter_rows,
    slice_batches,
)
from cardsift.sources.workspace import materialize

MAX_BROADCAST_BYTES = 2**30

# Maximum interpolation weight of a context, and the context count at which it gets half of that.
MAX_CONTEXT_WEIGHT = 0.5
HALF_WEIGHT_COUNT = 200

_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)

Lookup = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]
"""Maps sorted keys to their levels and the exact counts of the unigrams among them."""


def score_documents(
    docs_df: DataFrame, model: NgramModel, broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known` (seen in training) and two log10 probabilities per row.

    `base_score` uses exact unigram counts with add-half smoothing. `score` uses the Bloom filter
    counts: it starts from the same unigram formula and interpolates each longer context, weighted
    by its frequency. A null text is scored as just the end token. Rows are scored independently,
    regardless of id, and other columns are ignored. Texts are never truncated, and empty input
    returns no rows. A model trained on an empty corpus gives every token probability 1.
    """
    texts_df = docs_df.select(col("doc_id").cast("bigint").alias("doc_id"), "text")
    scorer = _Scorer(
        model.order, model.n_documents, model.n_tokens, model.vocabulary_size
    )
    if model.size_bytes > broadcast_bytes:
        return _score_by_shuffle(texts_df, model, scorer)
    layout, n_shards = [], model.n_shards

    def iter_shard_bytes() -> Iterator[bytes]:
        for shard in model.shards.toLocalIterator():
            layout.append(shard[:3])
            yield shard.content
        # Add padding, because an empty file cannot be memory-mapped.
        yield bytes(8)

    file_name = broadcast_file(docs_df.sparkSession, iter_shard_bytes())

    def score_batches(batches: Batches) -> Batches:
        words = np.asarray(np.memmap(SparkFiles.get(file_name), np.uint64, "r"))
        store = CountStore(words, layout, n_shards)
        for batch in slice_batches(batches, "text"):
            yield scorer.score(batch, lambda keys: _lookup_keys(store, keys))

    return map_batches(texts_df, score_batches, _SCORES_SCHEMA)


@dataclass(frozen=True)
class _Scorer:
    order: int
    n_documents: int
    n_tokens: int
    vocabulary_size: int

    def score(self, batch: pa.RecordBatch, lookup: Lookup) -> pa.RecordBatch:
        keys, offsets = compute_ngram_keys(batch["text"], self.order)
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        levels, unigram_counts = lookup(unique_keys)
        exact_counts = np.zeros(len(unique_keys), np.int64)
        exact_counts[is_unigram(unique_keys)] = unigram_counts
        inverse = inverse.reshape(keys.shape)
        exact_counts = exact_counts[inverse[0]]

        def sum_per_text(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values, offsets[:-1])

        columns = {
            "doc_id": batch["doc_id"],
            "n_tokens": np.diff(offsets),
            "n_known": sum_per_text((exact_counts > 0).astype(np.int64)),
            "base_score": sum_per_text(np.log10(self._add_half(exact_counts))),
            "score": sum_per_text(
                np.log10(
                    self._smoothed(ESTIMATED_COUNT_BY_LEVEL[levels[inverse]], offsets)
                )
            ),
        }
        return pa.record_batch(columns)

    def _add_half(self, counts: np.ndarray) -> np.ndarray:
        return (counts + 0.5) / (self.n_tokens + 0.5 * (self.vocabulary_size + 1))

    def _smoothed(self, counts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Apply Jelinek-Mercer interpolation, capping n-gram counts at their prefix and suffix's."""
        capped_counts = np.minimum(counts[0], self.n_tokens)
        probability = self._add_half(capped_counts)
        for ngram_counts in counts[1:]:
            context_counts = previous(
                capped_counts,
                offsets,
                ESTIMATED_COUNT_BY_LEVEL[quantise_counts(self.n_documents)],
            )
            capped_counts = np.minimum(
                ngram_counts, np.minimum(capped_counts, context_counts)
            )
            weight = (
                MAX_CONTEXT_WEIGHT
                * context_counts
                / (context_counts + HALF_WEIGHT_COUNT)
            )
            probability = (
                1 - weight
            ) * probability + weight * capped_counts / np.maximum(context_counts, 1)
        return probability


def _lookup_keys(store: CountStore, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return store.levels(keys), store.exact_counts(keys[is_unigram(keys)])


def _score_by_shuffle(
    texts_df: DataFrame, model: NgramModel, scorer: _Scorer
) -> DataFrame:
    """Score each slice of texts by shuffling its distinct keys to the model shards for lookup.

    The slices are materialized so that the lookup and scoring stages see identical data.
    """
    n_shards = model.n_shards

    def serialize_slices(batches: Batches) -> Batches:
        for batch_idx, batch in enumerate(slice_batches(batches, "text")):
            slice_id = TaskContext.get().partitionId() << 32 | batch_idx
            yield pa.record_batch(
                {"slice": [slice_id], "content": [_serialize_batch(batch)]}
            )

    def build_requests(batches: Batches) -> Batches:
        for slice_id, packed in iter_rows(slice_batches(batches, "content")):
            keys = distinct(
                compute_ngram_keys(_deserialize_batch(packed)["text"], scorer.order)[
                    0
                ].ravel()
            )
            shard_ids, key_slices = split_by_shard(keys, n_shards)
            requests = [pack_keys(keys[key_slice]) for key_slice in key_slices]
            slice_ids = np.full(len(shard_ids), slice_id)
            yield pa.record_batch(
                {"shard": shard_ids, "slice": slice_ids, "content": requests}
            )

    def handle_requests(batches: Batches) -> Batches:
        store = CountStore(np.empty(0, np.uint64), [], n_shards)
        for batch in slice_batches(batches, "content"):
            responses = []
            for shard_id, slice_id, content, *sizes in iter_rows([batch]):
                if slice_id is None:
                    store = CountStore.of(
                        BloomShard(shard_id, *sizes, content), n_shards
                    )
                else:
                    levels, counts = _lookup_keys(store, unpack_keys(content))
                    payload = {
                        "content": levels.tobytes(),
                        "counts": pack_counts(counts),
                    }
                    responses.append({"slice": slice_id, "shard": shard_id} | payload)
            if responses:
                yield pa.RecordBatch.from_pylist(responses)

    def score_slices(batches: Batches) -> Batches:
        for _, rows in groupby(
            iter_rows(slice_batches(batches, "content")), itemgetter(0)
        ):
            _, _, (packed, *levels), (_, *counts) = zip(*rows)
            levels = np.frombuffer(b"".join(levels), np.uint8)
            counts = np.concatenate(list(map(unpack_counts, counts)))
            yield scorer.score(_deserialize_batch(packed), lambda _: (levels, counts))

    def colocate(
        left_df: DataFrame, right_df: DataFrame, key_col: str, sort_col: str
    ) -> DataFrame:
        """Union, partition by `key_col` and sort. `right_df` rows lack `sort_col` and sort first."""
        combined_df = left_df.unionByName(right_df, allowMissingColumns=True)
        return combined_df.repartition(key_col).sortWithinPartitions(key_col, sort_col)

    slices_df = materialize(
        map_batches(texts_df, serialize_slices, "slice bigint, content binary")
    )
    requests_df = map_batches(
        slices_df, build_requests, "shard bigint, slice bigint, content binary"
    )
    schema = "slice bigint, shard bigint, content binary, counts binary"
    by_shard_df = colocate(requests_df, model.shards, "shard", "slice")
    responses_df = materialize(map_batches(by_shard_df, handle_requests, schema))
    return map_batches(
        colocate(responses_df, slices_df, "slice", "shard"),
        score_slices,
        _SCORES_SCHEMA,
    )


def _serialize_batch(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _deserialize_batch(packed: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(packed).read_next_batch()
