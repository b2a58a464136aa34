"""Search an inverted multi-index by routing each query to its nearest cells.

Cells with the same first centroid form a strip. Strips are concatenated and split into equal-sized
blocks, which spreads a skewed cell across several tasks. Only the strip sizes are collected to the
driver, and the number of strips is roughly the square root of the number of cells.
"""

import math
from dataclasses import dataclass
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, pmod, row_number, xxhash64

from cardsift import session
from cardsift.llm.buffers import lengths_to_offsets
from cardsift.llm.neighbours.quantiser import Quantiser
from cardsift.llm.neighbours.reranking import NEIGHBOUR_SCHEMA, rerank
from cardsift.llm.workers import Batches, map_batches
from cardsift.sources.workspace import materialize

RANKED_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"

BLOCK_BYTES = 32 * 2**20
_MIN_BLOCK_ROWS = 256
_PROBES_PER_BATCH = 4096
_PROBE_SCHEMA = (
    "block bigint, vec_id bigint, vector binary, nearest_cell bigint, cells binary"
)

# Queries with fewer than k results are retried with the probed cell count scaled by this factor.
_PROBE_EXPANSION_FACTOR = 8


@dataclass(frozen=True)
class MultiIndex:
    """Inverted multi-index over vectors of the same dimension."""

    entries: DataFrame
    """One row per indexed vector: `vec_id`, `cell` and the `vector` serialized as bytes."""
    quantiser: Quantiser
    strip_starts: np.ndarray
    visit_cells: int

    @classmethod
    def of(
        cls, entries_df: DataFrame, quantiser: Quantiser, visit_cells: int
    ) -> "MultiIndex":
        strip_sizes = np.zeros(len(quantiser.first), np.int64)
        by_strip = entries_df.groupBy(floor(col("cell") / len(quantiser.second)))
        for strip, size in by_strip.count().collect():
            strip_sizes[strip] = size
        return cls(entries_df, quantiser, lengths_to_offsets(strip_sizes), visit_cells)

    @property
    def dimension(self) -> int:
        return self.quantiser.first.shape[1] + self.quantiser.second.shape[1]

    @property
    def visit_share(self) -> float:
        return self.visit_cells / self.quantiser.n_cells

    def search(
        self, queries_df: DataFrame, k: int, visit_share: float | None
    ) -> DataFrame:
        """Return the top `k` neighbours of each query as `RANKED_SCHEMA` rows.

        Queries must have distinct `vec_id`s. Those whose `vector` does not match the index
        dimension are skipped.
        """
        n_cells, result_dfs = self.quantiser.n_cells, []
        n_probe = (
            self.visit_cells
            if visit_share is None
            else math.ceil(visit_share * n_cells) or 1
        )
        pending_df = queries_df.filter(F.size("vector") == self.dimension)
        while n_probe < n_cells:
            ranked_df = materialize(self._ranked(pending_df, k, n_probe))
            completed_df = ranked_df.filter(col("rank") == k).select("query_id")
            result_dfs.append(ranked_df.join(completed_df, "query_id", "left_semi"))
            pending_df = materialize(
                pending_df.join(completed_df.toDF("vec_id"), "vec_id", "left_anti")
            )
            if pending_df.isEmpty():
                break
            n_probe *= _PROBE_EXPANSION_FACTOR
        else:
            result_dfs.append(self._ranked(pending_df, k, n_cells))
        return reduce(lambda acc, df: acc.union(df), result_dfs)

    def _ranked(self, queries_df: DataFrame, k: int, n_probe: int) -> DataFrame:
        n_partitions = session.get_shuffle_partitions(queries_df.sparkSession)
        block_rows = min(
            int(self.strip_starts[-1]) // n_partitions,
            BLOCK_BYTES // (8 * self.dimension),
        )
        block_rows = max(block_rows, _MIN_BLOCK_ROWS)
        probes_df = self._probes(
            queries_df.repartition(n_partitions, "vec_id"), n_probe, block_rows
        )
        combined_df = self._in_blocks(block_rows).unionByName(
            probes_df, allowMissingColumns=True
        )
        # Within a block, entries sort first, and queries that probe the same cells end up adjacent.
        partitioned_df = combined_df.repartitionById(
            n_partitions, pmod("block", lit(n_partitions)).cast("int")
        )
        sorted_df = partitioned_df.sortWithinPartitions("block", "nearest_cell").drop(
            "nearest_cell"
        )
        neighbours_df = map_batches(
            sorted_df, lambda batches: rerank(batches, k), NEIGHBOUR_SCHEMA
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        ranked_df = neighbours_df.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        )
        return ranked_df.filter(col("rank") <= k)

    def _in_blocks(self, block_rows: int) -> DataFrame:
        starts = lit(self.strip_starts)
        strip = floor(col("cell") / len(self.quantiser.second))
        position = starts[strip] + pmod(
            xxhash64("vec_id"), starts[strip + 1] - starts[strip]
        )
        block = floor(position / block_rows).alias("block")
        return self.entries.select(block, "cell", "vec_id", "vector")

    def _probes(
        self, queries_df: DataFrame, n_probe: int, block_rows: int
    ) -> DataFrame:
        """Return one row per query and target block with the `cells` to probe (null means all)."""
        quantiser = self.quantiser
        cells_per_strip = len(self.quantiser.second)
        block_starts = np.arange(0, self.strip_starts[-1], block_rows)
        start_cells = (
            np.searchsorted(self.strip_starts, block_starts, side="right") - 1
        ) * cells_per_strip
        end_cells = (
            np.searchsorted(self.strip_starts, block_starts + block_rows)
            * cells_per_strip
        )

        def route_query(query: np.ndarray) -> list[tuple[int, int, bytes | None]]:
            if n_probe >= quantiser.n_cells:
                return [(block, 0, None) for block in range(len(block_starts))]
            nearest_cells = np.fromiter(
                islice(quantiser.traverse(query), n_probe), np.int64
            )
            cells = np.sort(nearest_cells)
            starts = np.searchsorted(cells, start_cells)
            ends = np.searchsorted(cells, end_cells)
            blocks = np.flatnonzero(ends > starts).tolist()
            return [
                (b, nearest_cells[0], cells[starts[b] : ends[b]].tobytes())
                for b in blocks
            ]

        def generate_probes(batches: Batches) -> Batches:
            rows = []
            for batch in batches:
                for query_id, query in zip(
                    batch["vec_id"].to_pylist(), as_matrix(batch["vector"])
                ):
                    packed = query.tobytes()
                    rows += [
                        (block, query_id, packed, *rest)
                        for block, *rest in route_query(query)
                    ]
                    if len(rows) >= _PROBES_PER_BATCH:
                        yield _build_probe_batch(rows)
                        rows = []
            if rows:
                yield _build_probe_batch(rows)

        return map_batches(queries_df, generate_probes, _PROBE_SCHEMA)


def as_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _build_probe_batch(rows: list[tuple]) -> pa.RecordBatch:
    arrow_types = {"bigint": pa.int64(), "binary": pa.binary()}
    fields = [
        (name, arrow_types[sql_type])
        for name, sql_type in map(str.split, _PROBE_SCHEMA.split(","))
    ]
    return pa.record_batch(list(map(list, zip(*rows))), schema=pa.schema(fields))
