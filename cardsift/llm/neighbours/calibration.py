"""Calibrate how many cells a search must probe, using brute-force search over the full index.

In a larger table, nearest neighbours are closer and are found in fewer probes. Calibrating on a
sample would therefore overestimate the fraction of cells to probe when searching the full table.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, collect_list, row_number

from cardsift.llm.neighbours.quantiser import Quantiser, squared_distances
from cardsift.llm.workers import Batches, map_batches, slice_batches


def estimate_cells_for_recall(
    entries: DataFrame,
    quantiser: Quantiser,
    query_ids: np.ndarray,
    queries: np.ndarray,
    k: int,
    recall: float,
) -> int:
    """Estimate how many cells to probe for `queries` to reach the target `recall` at `k`."""
    probe_counts = []
    for query_index, cells in _find_neighbour_cells(
        entries, query_ids, queries, k
    ).collect():
        probe_counts.extend(quantiser.steps_to(queries[query_index], np.array(cells)))
    return (
        int(np.quantile(probe_counts, recall, method="higher"))
        if probe_counts
        else quantiser.n_cells
    )


def _find_neighbour_cells(
    entries: DataFrame, query_ids: np.ndarray, queries: np.ndarray, k: int
) -> DataFrame:
    """Return the `cells` of the `k` nearest rows per `query` index, merging each task's top `k`."""

    def find_local_top_k(batches: Batches) -> Batches:
        distances, cells = np.empty((len(queries), 0)), np.empty(
            (len(queries), 0), np.int64
        )
        for batch in slice_batches(batches, "vector"):
            points = np.frombuffer(b"".join(batch["vector"].to_pylist())).reshape(
                len(batch), -1
            )
            batch_distances = squared_distances(queries, points)
            batch_distances[query_ids[:, None] == batch["vec_id"].to_numpy()] = np.inf
            distances = np.hstack([distances, batch_distances])
            cells = np.hstack(
                [
                    cells,
                    np.broadcast_to(batch["cell"].to_numpy(), batch_distances.shape),
                ]
            )
            if distances.shape[1] > k:
                top_k_indices = np.argpartition(distances, k, axis=1)[:, :k]
                distances, cells = (
                    np.take_along_axis(values, top_k_indices, axis=1)
                    for values in (distances, cells)
                )
        is_finite = np.isfinite(distances)
        columns = {
            "query": np.nonzero(is_finite)[0],
            "gap": distances[is_finite],
            "cell": cells[is_finite],
        }
        yield pa.record_batch(columns)

    candidates = map_batches(
        entries, find_local_top_k, "query bigint, gap double, cell bigint"
    )
    rank = row_number().over(Window.partitionBy("query").orderBy("gap", "cell"))
    top_k = candidates.withColumn("rank", rank).filter(col("rank") <= k)
    return top_k.groupBy("query").agg(collect_list("cell").alias("cells"))
