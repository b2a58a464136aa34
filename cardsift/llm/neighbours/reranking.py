"""Rerank entries in the probed cells. Each task loads one block at a time and streams its queries.

A single matrix product estimates the distances for a batch of queries. Its rounding error is
bounded, so every possible top-k entry is shortlisted and only the shortlist needs exact distances.
"""

from collections.abc import Iterable, Sequence
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa

from cardsift.llm.buffers import lengths_to_offsets
from cardsift.llm.workers import Batches, iter_rows

NEIGHBOUR_SCHEMA = "query_id bigint, vec_id bigint, score double"

_QUERY_BATCH_SIZE = 32


def rerank(batches: Batches, k: int) -> Batches:
    """Yield the `k` nearest neighbours of each query within each block.

    Input rows are (block, cell, id, vector, cells), grouped by block with entries before probes.
    """
    for _, block_rows in groupby(iter_rows(batches), itemgetter(0)):
        block = None
        for is_probe, rows in groupby(block_rows, lambda row: row[1] is None):
            if not is_probe:
                block = _IndexBlock(rows, k)
            elif block:
                yield from map(block.nearest, batched(rows, _QUERY_BATCH_SIZE))


class _IndexBlock:
    def __init__(self, entries: Iterable[tuple], k: int) -> None:
        # Ties break on id, so keep the k smallest ids per vector, plus one to cover a self-match.
        groups = groupby(sorted(entries, key=itemgetter(1, 3, 2)), itemgetter(1, 3))
        _, cells, ids, packed, _ = zip(
            *(row for _, rows in groups for row in list(rows)[: k + 1])
        )
        self._k = k
        self._cells = np.array(cells)
        self._ids = np.array(ids)
        self._points = _unpack_vectors(packed)
        self._squares = np.einsum("ij,ij->i", self._points, self._points)

    def nearest(self, probes: Sequence[tuple]) -> pa.RecordBatch:
        _, _, query_ids, packed, cells = zip(*probes)
        query_ids = np.array(query_ids)
        queries = _unpack_vectors(packed)
        rows, candidate_mask = self._visited(cells)
        ids, points = self._ids[rows], self._points[rows]
        candidate_mask = candidate_mask & (ids != query_ids[:, None])
        if len(ids) > self._k:
            candidate_mask &= self._may_be_nearest(queries, rows, candidate_mask)
        query_idx, entry_idx = np.nonzero(candidate_mask)
        scores = [
            np.linalg.norm(points[shortlist] - query, axis=1)
            for query, shortlist in zip(
                queries, np.split(entry_idx, candidate_mask.sum(axis=1).cumsum())
            )
        ]
        scores = np.concatenate(scores)
        order = np.lexsort((ids[entry_idx], scores, query_idx))
        top_k = order[
            np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < self._k
        ]
        columns = [query_ids[query_idx[top_k]], ids[entry_idx[top_k]], scores[top_k]]
        return pa.record_batch(columns, names=["query_id", "vec_id", "score"])

    def _visited(
        self, cells: Sequence[bytes | None]
    ) -> tuple[np.ndarray | slice, np.ndarray]:
        """Return the rows probed by any query, and a per-query mask over those rows."""
        if cells[0] is None:
            return slice(None), np.True_
        probed_cells = np.frombuffer(b"".join(cells), np.int64)
        starts = np.searchsorted(self._cells, probed_cells)
        sizes = np.searchsorted(self._cells, probed_cells, side="right") - starts
        entry_idx = np.repeat(
            starts - lengths_to_offsets(sizes)[:-1], sizes
        ) + np.arange(sizes.sum())
        query_idx = np.repeat(
            np.arange(len(cells)), [len(packed) // 8 for packed in cells]
        )
        is_probed = np.zeros(len(self._cells), bool)
        is_probed[entry_idx] = True
        rows = np.flatnonzero(is_probed)
        column_by_row = np.empty(len(is_probed), np.int64)
        column_by_row[rows] = np.arange(len(rows))
        candidate_mask = np.zeros((len(cells), len(rows)), bool)
        candidate_mask[np.repeat(query_idx, sizes), column_by_row[entry_idx]] = True
        return rows, candidate_mask

    def _may_be_nearest(
        self, queries: np.ndarray, rows: np.ndarray | slice, candidate_mask: np.ndarray
    ) -> np.ndarray:
        sq_norms = self._squares[rows]
        estimates = np.where(
            candidate_mask, sq_norms - 2 * queries @ self._points[rows].T, np.inf
        )
        magnitudes = sq_norms.max() + np.einsum("ij,ij->i", queries, queries)
        max_error = 4 * (queries.shape[1] + 4) * np.finfo(float).eps * magnitudes
        threshold = (
            np.partition(estimates, self._k - 1, axis=1)[:, self._k - 1] + 2 * max_error
        )
        return ~(estimates > threshold[:, None])


def _unpack_vectors(vectors: Sequence[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(vectors)).reshape(len(vectors), -1)
