"""Tests for the Bloom filter and sparse lookup join. Joins stay exact at any filter saturation."""

import pytest
from pyspark.sql.functions import col

from cardsift.operators import sieve
from cardsift.operators.joins import sparse_lookup_join
from tests.support import (
    assert_same_rows,
    with_read_counter,
    make_df,
    collect_rows,
    session_setting,
)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(0, 50_000, 50)
    probe_df = spark.range(50_000).select(col("id").cast("int"))
    matches = set(
        collect_rows(probe_df.filter(sieve.bloom_might_contain(col("id"), keys_df)))
    )
    assert matches >= set(collect_rows(keys_df)) and len(matches) < 1200


@pytest.mark.parametrize(
    ("wanted", "expected"), [([], False), ([("a",), (None,)], True)]
)
def test_bloom_might_contain_never_returns_null(spark, wanted, expected):
    might_contain = sieve.bloom_might_contain(
        col("id"), make_df(spark, "id string", wanted)
    )
    result_df = make_df(spark, "id string", [("a",), (None,)]).select(
        "id", might_contain
    )
    assert_same_rows(result_df, [("a", expected), (None, False)])


@pytest.mark.parametrize("store", [False, True])
@pytest.mark.parametrize("how", ["left", "left_semi"])
@pytest.mark.parametrize("most_words", [1, sieve.MOST_WORDS])
def test_sparse_lookup_join_matches_regular_join(
    spark, no_broadcast, monkeypatch, how, most_words, store
):
    monkeypatch.setattr(sieve, "MOST_WORDS", most_words)
    ids = [None, "", *map(str, range(1000))] * 2 + ["10"] * 500
    df = make_df(spark, "amt int, id string", enumerate(ids))
    labels = [
        (None, 1),
        ("", 2),
        ("absent", 3),
        *((str(n), n) for n in range(0, 1000, 10)),
    ]
    lookup_df = make_df(spark, "id string, label int", labels)
    result_df = sparse_lookup_join(df, lookup_df, "id", how, store)
    expected_df = df.join(lookup_df, "id", how)
    assert result_df.columns == expected_df.columns
    assert_same_rows(result_df, collect_rows(expected_df))


@pytest.mark.parametrize(("crowded", "passes"), [(sieve.CROWDED, 1), (9, 3)])
def test_input_is_materialized_unless_bloom_filter_is_saturated(
    spark, no_broadcast, monkeypatch, crowded, passes
):
    monkeypatch.setattr(sieve, "CROWDED", crowded)
    df, rows_read = with_read_counter(spark.range(1000))
    result_df = sparse_lookup_join(df, spark.range(10), "id", "left_semi", store=True)
    assert_same_rows(result_df, [(n,) for n in range(10)])
    assert rows_read.value == passes * 1000


def test_large_lookup_with_known_count_skips_size_and_count_scans(spark):
    lookup_df, rows_read = with_read_counter(spark.range(100))
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "500"):
        result_df = sparse_lookup_join(
            spark.range(90, 1000), lookup_df, "id", "left_semi", count=100
        )
        assert_same_rows(result_df, [(n,) for n in range(90, 100)])
    # The lookup table is scanned once to build the Bloom filter and once for the join.
    assert rows_read.value == 2 * 100
