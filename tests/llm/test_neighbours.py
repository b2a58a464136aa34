import math

import numpy as np
import pytest

from cardsift.llm import neighbours
from cardsift.llm.neighbours.quantiser import Quantiser
from cardsift.llm.tables import EMBEDDINGS
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, make_df, collect_rows


def brute_force_knn(vectors, query_ids, k=10):
    for query in query_ids:
        candidates = sorted(
            (math.dist(vectors[query], v), n) for n, v in vectors.items() if n != query
        )
        yield from (
            (query, rank, n, distance)
            for rank, (distance, n) in enumerate(candidates[:k], 1)
        )


def test_traverse_visits_each_cell_once_in_distance_order():
    rng = np.random.default_rng(0)
    quantiser = Quantiser.fit(rng.normal(size=(300, 7)), 9)
    query = rng.normal(size=7)
    centroids = np.array(
        [[*first, *second] for first in quantiser.first for second in quantiser.second]
    )
    assert (
        list(quantiser.traverse(query))
        == np.argsort(((centroids - query) ** 2).sum(axis=1)).tolist()
    )


def test_recall_against_brute_force(spark):
    points = np.random.default_rng(1).normal(size=(6000, 24)).astype(np.float32)
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    df = make_df(spark, EMBEDDINGS.schema, vectors.items())
    index = neighbours.build_index(df, sample_rows=3000)
    query_df = df.filter("vec_id % 100 = 0")
    expected = list(brute_force_knn(vectors, range(0, 6000, 100)))
    assert_same_rows(index.search(query_df, visit_share=1.0), expected)
    actual = {(query, n) for query, _, n, _ in collect_rows(index.search(query_df))}
    recall = len(actual & {(query, n) for query, _, n, _ in expected}) / len(expected)
    assert index.parts[0].visit_share < 0.7 and recall >= 0.9
    assert neighbours.measure_recall(index, query_df) == pytest.approx(recall)


def test_larger_index_scans_smaller_fraction(spark):
    points = np.random.default_rng(2).normal(size=(30_000, 8)).astype(np.float32)
    df = make_df(spark, EMBEDDINGS.schema, enumerate(points.tolist()))
    small_index = neighbours.build_index(df.filter("vec_id < 1000"), sample_rows=1000)
    large_index = neighbours.build_index(df, sample_rows=1000)
    assert large_index.parts[0].visit_share < small_index.parts[0].visit_share / 2
    assert (
        large_index.parts[0].quantiser.n_cells
        > 25 * small_index.parts[0].quantiser.n_cells
    )
    query_df = df.filter("vec_id % 100 = 0")
    assert neighbours.measure_recall(large_index, query_df) >= 0.9


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid = {0: [1.0, 0.0], 7: [1.0, 2.0], 3: [1.0, -2.0], 100: [1.0, 0.0]}
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        *valid.items(),
        (7, valid[7]),
        (None, [1.0, 0.5]),
        *zip(range(200, 900, 100), invalid),
    ]
    df = with_conflicting_columns(make_df(spark, EMBEDDINGS.schema, rows))
    actual = neighbours.build_index(df).search(df.filter("vec_id % 100 = 0"))
    assert_same_rows(actual, brute_force_knn(valid, [0, 100]))


def test_searches_each_dimensionality_separately_until_k_neighbours_found(spark):
    rng = np.random.default_rng(3)
    # This far from the origin, a matrix product lacks the precision to distinguish these vectors.
    vectors_2d = dict(enumerate((1e9 + rng.normal(size=(300, 2))).tolist()))
    vectors_5d = dict(enumerate(rng.normal(size=(40, 5)).tolist(), 300))
    df = make_df(
        spark,
        "vec_id bigint, embedding array<double>",
        (vectors_2d | vectors_5d).items(),
    )
    index = neighbours.build_index(df)
    query_df = df.filter("vec_id % 100 = 0")
    expected = [
        *brute_force_knn(vectors_2d, [0, 100, 200], 39),
        *brute_force_knn(vectors_5d, [300], 39),
    ]
    assert_same_rows(index.search(query_df, k=39, visit_share=1.0), expected)
    approximate = index.search(query_df.filter("vec_id = 300"), k=39, visit_share=0.01)
    assert_same_rows(approximate, expected[-39:])


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_vector_index_returns_no_neighbours(spark, rows):
    df = make_df(spark, EMBEDDINGS.schema, rows)
    assert neighbours.build_index(df).search(df).isEmpty()
