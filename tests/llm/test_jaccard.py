import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import create_map, lit

from cardsift.llm import jaccard, survivors
from cardsift.llm.jaccard import pivots
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_random_words,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, make_df


def connected_components(num_nodes, edges):
    labels = list(range(num_nodes))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    return labels


def find_similar_pairs(sets, percent):
    return [
        (a, b)
        for (a, left), (b, right) in combinations(enumerate(sets), 2)
        if left and 100 * len(left & right) >= percent * len(left | right)
    ]


def build_shingle_sets(texts, width):
    shingle_sets = []
    for words in (split_words(text, lower=True) for text in texts):
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        shingle_sets.append({tuple(words[start : start + width]) for start in starts})
    return shingle_sets


def brute_force_clusters(texts, width, percent):
    shingle_sets = build_shingle_sets(texts, width)
    labels = connected_components(
        len(shingle_sets), find_similar_pairs(shingle_sets, percent)
    )
    return [
        (doc_id, len(shingles), label)
        for doc_id, (shingles, label) in enumerate(zip(shingle_sets, labels))
    ]


def make_near_duplicate_texts(seed):
    """Generate edited, truncated and chained variants on both sides of the similarity threshold.

    Some texts also share a common passage.
    """
    rng = random.Random(seed)
    shared_passage, texts = make_random_words(rng, 80), []
    for _ in range(14):
        variants = [make_random_words(rng, rng.choice((12, 40, 90, 300)))]
        for _ in range(rng.choice((1, 4, 30))):
            words = list(rng.choice(variants))
            for _ in range(rng.randrange(3)):
                words[rng.randrange(len(words))] = make_random_words(rng, 1)[0]
            start = rng.randrange(len(words) // 7 + 1) * rng.randrange(2)
            variants.append(words[start:])
        texts += variants
    texts += [
        shared_passage + make_random_words(rng, rng.randrange(25)) for _ in range(60)
    ]
    texts += [
        make_random_words(rng, rng.randrange(1, 30), vocabulary=3) for _ in range(60)
    ]
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80), (1, 50)])
def test_components_match_brute_force(spark, width, percent):
    texts = [
        *make_near_duplicate_texts(width),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "É",
        "é",
    ]
    docs = with_conflicting_columns(documents(spark, texts))
    components_df = jaccard.similarity_components(docs, width, percent)
    assert_same_rows(components_df, brute_force_clusters(texts, width, percent))


def test_splits_oversized_regions_without_losing_edges(
    spark, no_broadcast, monkeypatch
):
    monkeypatch.setattr(survivors, "BROADCAST_IDS", 0)
    texts = make_near_duplicate_texts(7)
    components_df = jaccard.similarity_components(
        documents(spark, texts), 3, 90, region_bytes=2**16
    )
    assert_same_rows(components_df, brute_force_clusters(texts, 3, 90))


def test_returns_all_similar_pairs_of_distinct_sets(spark):
    texts = [*make_near_duplicate_texts(8), None]
    shingle_sets = build_shingle_sets(texts, 3)
    canonical_ids = [shingle_sets.index(shingles) for shingles in shingle_sets]
    expected_pairs = {
        (a, b)
        for a, b in find_similar_pairs(shingle_sets, 85)
        if canonical_ids[a] == a and canonical_ids[b] == b
    }
    pairs_df, membership_df = jaccard.similar_pairs(
        documents(spark, texts), 3, 85, region_bytes=2**17
    )
    assert_same_rows(pairs_df, expected_pairs)
    assert_same_rows(
        membership_df,
        [
            (canonical_id, doc_id)
            for doc_id, canonical_id in enumerate(canonical_ids[:-1])
        ],
    )


def test_counts_links_for_every_document(spark):
    texts = [*make_near_duplicate_texts(9), "a b", "A B", "a  b", "", "", None]
    degrees = Counter(
        doc_id
        for edge in find_similar_pairs(build_shingle_sets(texts, 3), 85)
        for doc_id in edge
    )
    rows = [*enumerate(texts), (0, texts[0]), (1, "~ sorts last"), (None, texts[2])]
    docs = with_conflicting_columns(make_df(spark, "doc_id bigint, text string", rows))
    assert_same_rows(
        jaccard.link_counts(docs, 3, 85),
        [(doc_id, degrees[doc_id]) for doc_id in range(len(texts))],
    )


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{n}" for n in range(10)]
    texts = [" ".join(words), " ".join(words[:9]), " ".join(words[2:])]
    components_df = jaccard.similarity_components(
        documents(spark, texts), width=1, percent=90
    )
    assert_same_rows(components_df, [(0, 10, 0), (1, 9, 0), (2, 8, 2)])


@pytest.mark.parametrize("seed", range(20))
def test_region_edges_match_brute_force(seed):
    rng = random.Random(seed)
    centres = [set(rng.sample(range(90), 30)) for _ in range(rng.randint(1, 8))]
    shingle_sets = [
        rng.choice(centres) ^ set(rng.sample(range(90), rng.randrange(5)))
        for _ in range(90)
    ]
    arrays = [np.array(sorted(shingles), np.uint64) for shingles in shingle_sets]
    expected = find_similar_pairs(shingle_sets, 85)
    spanning_edges, _ = pivots.find_region_edges(arrays, 85)
    all_edges = set(map(tuple, pivots.find_region_edges(arrays, 85, True)[0]))
    assert connected_components(
        len(shingle_sets), spanning_edges
    ) == connected_components(len(shingle_sets), expected)
    assert all_edges == set(expected)


def test_cross_cell_edges_require_boundary_windows(monkeypatch):
    # A chain of sets in which only neighbours are similar. The first and third sets are the pivots.
    starts = [0, 2, 6, 4]
    arrays = [np.arange(start, start + 40, dtype=np.uint64) for start in starts]
    edges, stats = pivots.find_region_edges(arrays, 90, every_pair=True)
    assert edges.tolist() == [[0, 1], [1, 3], [2, 3]]
    assert (
        stats["cells at depth 1"],
        stats["window copies"],
        stats["cells at depth 2"],
    ) == (2, 1, 1)
    monkeypatch.setattr(pivots, "_window", lambda percent: 0)
    assert pivots.find_region_edges(arrays, 90, every_pair=True)[0].tolist() == [
        [0, 1],
        [2, 3],
    ]


def test_replicates_only_boundary_documents():
    distances = np.array([[0.05, 0.9], [0.3, 0.2], [0.9, 0.1], [1.0, 1.0], [0.5, 1.0]])
    cells = [
        np.flatnonzero(row).tolist()
        for row in pivots.assign_voronoi_cells(distances, 90)
    ]
    assert cells == [[1], [1, 2], [2], [0], [0, 1]]


def test_keeps_one_row_per_duplicate_group(spark):
    rows = [
        (5, "a b c"),
        (3, "A B C"),
        (3, "A B C"),
        (8, None),
        (9, None),
        (None, "a b c"),
    ]
    docs = with_conflicting_columns(make_df(spark, "doc_id bigint, text string", rows))
    docs = docs.withColumn("headers", create_map(lit("id"), "doc_id"))
    deduplicated_df = jaccard.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(deduplicated_df.select("doc_id", "text"), [rows[1], *rows[3:]])


def test_empty_input_returns_no_rows(spark):
    assert jaccard.drop_near_duplicates(documents(spark, [])).isEmpty()
    assert jaccard.link_counts(documents(spark, [])).isEmpty()
