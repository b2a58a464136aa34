"""Verify Hamming distances within size-bounded buckets and emit a reduced set of edges.

A cluster of near duplicates has far more edges than nodes. Each task therefore merges its matches
with union-find and emits at most one edge per document in each batch.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cardsift import session
from cardsift.llm.grouping import rebatch_by_key
from cardsift.llm.workers import Batches, map_batches

_ROWS_PER_BATCH = 2**17


def verify_buckets(members: DataFrame, max_distance: int) -> DataFrame:
    """Return id edges (`a`, `b`) that preserve the connectivity of the matches within buckets.

    `members` has `bucket`, `side`, `fingerprint` and `doc_id`. Sides -1 and 1 are compared with each
    other, and side 0 with every row, so bucket hash collisions cannot cause missed matches.
    """

    def verify_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_key(batches, "bucket", _ROWS_PER_BATCH):
            ids, nodes = np.unique(batch["doc_id"], return_inverse=True)
            pair_batches = _iter_matching_pairs(
                batch["bucket"], batch["side"], batch["fingerprint"], max_distance
            )
            root_ids = ids[
                _find_component_roots(
                    len(ids), (nodes[pairs] for pairs in pair_batches)
                )
            ]
            yield pa.record_batch(
                {"a": root_ids[root_ids != ids], "b": ids[root_ids != ids]}
            )

    n_partitions = session.get_shuffle_partitions(members.sparkSession)
    partitioned = members.repartition(n_partitions, "bucket").sortWithinPartitions(
        "bucket", "side"
    )
    return map_batches(partitioned, verify_batches, "a bigint, b bigint")


def _iter_matching_pairs(
    buckets: np.ndarray, sides: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield index pairs of matching rows. Each step compares all rows with their next candidate."""
    fingerprints, indices = fingerprints.view(np.uint64), np.arange(len(fingerprints))
    left = indices[sides <= 0]
    candidates = np.append(indices[sides >= 0], len(fingerprints))
    right = candidates[np.searchsorted(candidates, left, side="right")]
    bucket_ends = np.searchsorted(buckets, buckets[left], side="right")
    while (is_active := right < bucket_ends).any():
        left = left[is_active]
        right = right[is_active]
        bucket_ends = bucket_ends[is_active]
        is_match = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
        )
        yield np.stack([left[is_match], right[is_match]])
        right += 1


def _find_component_roots(
    n_nodes: int, edge_batches: Iterable[np.ndarray]
) -> np.ndarray:
    """Return the smallest node in each node's component, buffering about `n_nodes` edges at a time."""
    roots = np.arange(n_nodes)
    pending = []
    n_pending = 0
    for edges in edge_batches:
        pending.append(edges[:, roots[edges[0]] != roots[edges[1]]])
        n_pending += pending[-1].shape[1]
        if n_pending >= n_nodes:
            roots = _merged(roots, np.hstack(pending))
            pending = []
            n_pending = 0
    return _merged(roots, np.hstack(pending)) if pending else roots


def _merged(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    while (is_unmerged := roots[edges[0]] != roots[edges[1]]).any():
        edges = roots[edges[:, is_unmerged]]
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
