"""Build the vector index as a table. Codebook size scales with row count to keep cells small."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, exists, forall, lit, pmod, size, xxhash64

from cardsift.llm.neighbours.calibration import estimate_cells_for_recall
from cardsift.llm.neighbours.quantiser import Quantiser
from cardsift.llm.neighbours.search import RANKED_SCHEMA, MultiIndex, as_matrix
from cardsift.llm.workers import Batches, map_batches
from cardsift.operators.shapes import create_local_df
from cardsift.sources.workspace import materialize, only_result, release_materialized

ROWS_PER_CELL = 8

_SAMPLE_ROWS_PER_CENTROID = 100


@dataclass(frozen=True)
class VectorIndex:
    parts: Sequence[MultiIndex]
    """One index per vector dimension, most common first. Distance is undefined across dimensions."""

    @only_result
    def search(
        self, queries: DataFrame, k: int = 10, visit_share: float | None = None
    ) -> DataFrame:
        """Return each query's approximate `k` nearest neighbours.

        The columns are `query_id`, `rank` (1-based), `vec_id` and `score`. The score is the exact
        Euclidean distance, and ties go to the smaller id. A query returns fewer than `k` rows only
        if the index has no more vectors of its dimension, and never matches its own id. Queries are
        filtered as in `build_index`. `visit_share` is the fraction of cells to probe and defaults
        to the calibrated value; 1 gives an exact search.
        """
        valid_queries = materialize(_clean_vectors(queries))
        results = (part.search(valid_queries, k, visit_share) for part in self.parts)
        return reduce(
            lambda a, b: a.union(b),
            results,
            create_local_df(queries.sparkSession, [], RANKED_SCHEMA),
        )


def build_index(
    vectors: DataFrame,
    sample_rows: int = 500_000,
    rows_per_cell: float = ROWS_PER_CELL,
    recall: float = 0.98,
    k: int = 10,
    n_calibration_queries: int = 300,
) -> VectorIndex:
    """Build an index over `vectors`, which has `vec_id` and `embedding` columns.

    Each cell holds about `rows_per_cell` rows. The codebooks are fitted on at most `sample_rows`
    rows. Of these, `n_calibration_queries` are searched by brute force against the full index to
    estimate how many cells a search must probe to reach the target `recall` at `k`.

    Rows are dropped if the id is null, or if the vector is null, all zero, or contains a null or
    non-finite value. Vectors of each dimension are indexed separately. Rows are deduplicated by id,
    keeping the lexicographically smallest vector. Other columns are ignored, and searching an empty
    index returns no rows.
    """
    valid_vectors = materialize(_clean_vectors(vectors))
    parts = []
    dim_counts = valid_vectors.groupBy(size("vector").alias("length")).count()
    for dim, n_rows in dim_counts.orderBy(desc("count"), "length").collect():
        dim_vectors = valid_vectors.filter(size("vector") == dim)
        n_centroids = math.ceil(math.sqrt(n_rows / rows_per_cell))
        sample_table = _sample_rows(
            dim_vectors,
            n_rows,
            min(sample_rows, n_centroids * _SAMPLE_ROWS_PER_CENTROID),
        )
        sample_matrix = as_matrix(sample_table["vector"].combine_chunks())
        quantiser = Quantiser.fit(sample_matrix, n_centroids)
        entries = _build_index_entries(dim_vectors, quantiser)
        calibration_queries = (
            sample_table["vec_id"].to_numpy()[:n_calibration_queries],
            sample_matrix[:n_calibration_queries].copy(),
        )
        n_probes = estimate_cells_for_recall(
            entries, quantiser, *calibration_queries, k, recall
        )
        parts.append(MultiIndex.of(entries, quantiser, n_probes))
    release_materialized(valid_vectors)
    return VectorIndex(parts)


def measure_recall(
    index: VectorIndex, queries: DataFrame, k: int = 10, **options: float
) -> float:
    """Return the recall at `k` of a search with `options`, measured against an exact search."""
    exact = index.search(queries, k, visit_share=1.0)
    approximate = index.search(queries, k, **options)
    n_hits = exact.join(approximate, ["query_id", "vec_id"], "left_semi").count()
    n_expected = exact.count()
    release_materialized(exact, approximate)
    return n_hits / n_expected if n_expected else 1.0


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    vector = col("vector")
    typed_vectors = vectors.select(
        col("vec_id").cast("bigint").alias("vec_id"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    valid_vectors = typed_vectors.filter(
        col("vec_id").isNotNull() & is_finite & exists(vector, lambda x: x != 0)
    )
    return valid_vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _sample_rows(vectors: DataFrame, n_rows: int, sample_size: int) -> pa.Table:
    """Return a deterministic sample in hash order, sorting only about `2 * sample_size` rows."""
    id_hash = xxhash64("vec_id")
    candidates = vectors.filter(pmod(id_hash, lit(n_rows)) < 2 * sample_size + 100)
    return candidates.orderBy(id_hash).limit(sample_size).toArrow()


def _build_index_entries(vectors: DataFrame, quantiser: Quantiser) -> DataFrame:
    def assign_cells(batches: Batches) -> Batches:
        for batch in batches:
            points = as_matrix(batch["vector"])
            columns = {
                "vec_id": batch["vec_id"],
                "cell": quantiser.cells(points),
                "vector": [point.tobytes() for point in points],
            }
            yield pa.record_batch(columns)

    return materialize(
        map_batches(vectors, assign_cells, "vec_id bigint, cell bigint, vector binary")
    )
