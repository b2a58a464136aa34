"""Tests for the headline reports and reports with no SQL equivalent. All data is synthetic."""

import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit, when

from cardsift.layout import EVENT_TIME_COL
from cardsift.quality import amounts
from cardsift.reports import estimates, extracts, headline, trends
from cardsift.sources import datasets
from cardsift.sources.tables import HISTORY
from tests import awkward
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    get_executed_plan,
    collect_rows,
    get_sample_data_dir,
)

SCHEMA = f"category string, amt double, is_fraud int, {EVENT_TIME_COL} timestamp"


@pytest.fixture(params=["generated", "awkward", "empty"])
def history(request, spark, awkward_dir, empty_dir):
    data_dirs = {
        "generated": get_sample_data_dir("sf0.1"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }
    return HISTORY.read(spark, data_dirs[request.param])


def test_only_label_one_counts_as_fraud(spark):
    df = make_df(spark, SCHEMA, [("a", 1.0, 0), ("a", 2.675, 1), ("a", -4.0, 2)])
    assert collect_rows(headline.summary(df)) == [(3, 1, 33.33, -0.11, 2.67)]


def test_undefined_metrics_are_null(spark):
    assert collect_rows(headline.summary(make_df(spark, SCHEMA, []))) == [
        (0, 0, None, None, None)
    ]
    no_fraud_df = make_df(spark, SCHEMA, [("a", 5.0, 0)])
    assert collect_rows(headline.summary(no_fraud_df)) == [(1, 0, 0.0, 5.0, None)]


def test_categories_are_sorted_by_fraud_count_then_name(spark):
    rows = [("b", 1.0, 1)] + [("b", 1.0, 0)] * 31 + [("z", 1.0, 1)] * 2
    rows += [("B", 1.0, 1), ("a", 1.0, 0), (None, 1.0, 1)]
    report_df = headline.by_category(make_df(spark, SCHEMA, rows))
    assert collect_rows(report_df) == [
        ("z", 2, 100.0),
        ("B", 1, 100.0),
        ("b", 1, 3.12),
        ("a", 0, 0.0),
    ]


def test_period_is_derived_only_when_column_is_missing(spark):
    df = make_df(
        spark, SCHEMA, [("a", 1.0, 0, at("2024-01-01 05:59:59")), ("a", 1.0, 1, None)]
    )
    assert collect_rows(headline.by_period(df)) == [
        ("Noite", 1, 100.0),
        ("Madrugada", 0, 0.0),
    ]
    with_period_df = df.withColumn("transaction_period", lit("office"))
    assert collect_rows(headline.by_period(with_period_df)) == [("office", 1, 50.0)]


def test_headline_report_totals_reconcile(spark, awkward_dir):
    reports_df = headline.build_all_reports(HISTORY.read(spark, awkward_dir))
    rows = awkward.history_rows()
    expected_totals = len(rows), sum(row["is_fraud"] == 1 for row in rows)
    totals_df = reports_df.groupBy("report").sum("total_transactions", "total_fraud")
    assert_same_rows(
        totals_df,
        [(report, *expected_totals) for report in ("summary", "category", "period")],
    )


def test_reports_prune_columns_and_partitions_and_push_down_filters(
    spark, awkward_dir, tmp_path
):
    published_df = datasets.overwrite_and_read(
        HISTORY.read(spark, awkward_dir), str(tmp_path), ["category"]
    )
    assert "ReadSchema: struct<amt:double,is_fraud:int>" in get_executed_plan(
        headline.summary(published_df)
    )
    assert "ReadSchema: struct<is_fraud:int>" in get_executed_plan(
        headline.by_category(published_df)
    )
    assert "PartitionFilters: [isnotnull(category" in get_executed_plan(
        headline.summary(published_df.filter("category = '007'"))
    )
    assert "EqualTo(is_fraud,1)" in get_executed_plan(extracts.fraud_rows(published_df))


def reference_trim_outliers(rows: list[tuple]) -> list[tuple]:
    iterations = []
    while True:
        values = [amt for amt, _ in rows]
        mean = statistics.fmean(values) if values else None
        stddev = statistics.stdev(values) if len(values) > 1 else None
        outlier_labels = [
            label for amt, label in rows if stddev and abs(amt - mean) > 3 * stddev
        ]
        iterations.append(
            (
                len(iterations) + 1,
                len(rows),
                mean,
                stddev,
                len(outlier_labels),
                outlier_labels.count(1),
            )
        )
        if not outlier_labels:
            return iterations
        rows = [(amt, label) for amt, label in rows if abs(amt - mean) <= 3 * stddev]


def test_iterative_outlier_trimming_matches_reference(history):
    assert_same_rows(
        amounts.trim_outliers_iteratively(history),
        reference_trim_outliers(collect_rows(history.select("amt", "is_fraud"))),
    )


@pytest.mark.parametrize(
    "values",
    [[5.0], [0.1] * 30 + [1e15, -1e6], [1e9 + n / 8 for n in range(50)] + [3e9]],
    ids=["one row", "equal once trimmed", "large and close"],
)
def test_iterative_outlier_trimming_is_numerically_stable(spark, values):
    rows = [(value, 1) for value in values]
    assert_same_rows(
        amounts.trim_outliers_iteratively(
            make_df(spark, "amt double, is_fraud int", rows)
        ),
        reference_trim_outliers(rows),
    )


def test_approximate_quantiles_are_within_rank_error_bound(history):
    groups = defaultdict(list)
    for category, label, amt in collect_rows(
        history.select("category", "is_fraud", "amt")
    ):
        groups[category, label == 1].append(amt)
    actual = collect_rows(estimates.estimate_amount_quantiles(history.repartition(7)))
    assert {row[:3] for row in actual} == {
        (*key, len(values)) for key, values in groups.items()
    }
    for category, is_fraud, num_rows, *quantiles in actual:
        values = groups[category, is_fraud]
        assert quantiles == sorted(quantiles)
        for prob, estimate in zip(estimates.QUANTILES.values(), quantiles):
            assert (
                sum(value < estimate for value in values)
                <= (prob + 0.0005) * num_rows + 1
            )
            assert (
                sum(value <= estimate for value in values)
                >= (prob - 0.0005) * num_rows - 1
            )


def test_approximate_quantiles_stay_accurate_beyond_sketch_capacity(spark):
    num_rows = 2_000_000
    df = spark.range(0, num_rows, numPartitions=300).select(
        lit("a").alias("category"),
        lit(0).alias("is_fraud"),
        (col("id") * 1.0).alias("amt"),
    )
    [(_, _, actual_count, *quantiles)] = collect_rows(
        estimates.estimate_amount_quantiles(df)
    )
    assert actual_count == num_rows
    for prob, estimate in zip(estimates.QUANTILES.values(), quantiles):
        assert abs(estimate - prob * num_rows) <= 0.0005 * num_rows


def test_approximate_distinct_card_counts_are_within_tolerance(history):
    groups = defaultdict(list)
    transactions = collect_rows(
        history.select("category", EVENT_TIME_COL, "cc_num", "is_fraud")
    )
    for category, time, card, label in transactions:
        for month in (f"{time:%Y-%m}" if time else "unknown", "all"):
            groups[category, month].append((card, label))
    actual = collect_rows(estimates.estimate_distinct_cards(history))
    assert {row[:3] for row in actual} == {
        (*key, len(rows)) for key, rows in groups.items()
    }
    for category, month, _, card_count, fraud_card_count in actual:
        rows = groups[category, month]
        exact_fraud_count = len({card for card, label in rows if label == 1})
        assert card_count == pytest.approx(
            len({card for card, _ in rows}), rel=0.05, abs=2
        )
        assert fraud_card_count == (
            pytest.approx(exact_fraud_count, rel=0.05, abs=2)
            if exact_fraud_count
            else 0
        )


def assert_heavy_hitter_estimates(transactions_df):
    rows = collect_rows(transactions_df.select("cc_num", "merchant"))
    exact_counts = Counter(
        key for row in rows for key in zip(("card", "merchant"), row)
    )
    actual = collect_rows(estimates.find_heavy_hitters(transactions_df))
    reported_keys = {(kind, name) for kind, name, _ in actual}
    assert len(reported_keys) == len(actual)
    assert {
        key for key, count in exact_counts.items() if count >= 0.005 * len(rows)
    } <= reported_keys
    for kind, name, estimate in actual:
        assert exact_counts[kind, name] >= 0.0025 * len(rows)
        assert abs(estimate - exact_counts[kind, name]) <= 0.001 * len(rows) + 1


def test_heavy_hitters_are_within_error_bounds(history):
    assert_heavy_hitter_estimates(history)


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    hot_key = (
        when(row_id % 200 == 0, -1)
        .when(row_id % 401 == 0, -2)
        .when(row_id % 3 == 0, -3)
    )
    card = hot_key.otherwise(row_id)
    keys = [
        card.cast("string").alias("cc_num"),
        (row_id % 200).cast("string").alias("merchant"),
    ]
    assert_heavy_hitter_estimates(
        spark.range(0, 200_000, numPartitions=5).select(*keys)
    )


def test_review_sample_is_stratified_unbiased_and_deterministic(history):
    strata = defaultdict(set)
    for row in collect_rows(
        history.dropna(subset=["trans_num"]).select(*extracts.REVIEW_COLUMNS)
    ):
        strata[row[2], row[4] == 1].add(row)
    sample = collect_rows(extracts.sample_for_review(history))
    assert (
        len(set(sample))
        == len(sample)
        == sum(min(50, len(rows)) for rows in strata.values())
    )
    for key, candidates in strata.items():
        stratum_sample = [row for row in sample if (row[2], row[4] == 1) == key]
        assert {row[:5] for row in stratum_sample} <= candidates
        assert {row[5:] for row in stratum_sample} == {
            (len(candidates), len(candidates) / len(stratum_sample))
        }
        if len(candidates) > 500:
            median = statistics.median(row[3] for row in candidates)
            assert 8 <= sum(row[3] < median for row in stratum_sample) <= 42
    assert_same_rows(
        extracts.sample_for_review(history.orderBy("amt").repartition(5)), sample
    )


def test_fraud_rate_alert_requires_spike_over_recent_baseline(spark):
    def make_daily_rows(category: str, date: str, fraud_count: int) -> list[tuple]:
        return [(category, 1.0, int(i < fraud_count), at(date)) for i in range(100)]

    rows = [
        *make_daily_rows("jumps", "2024-03-01", 1),
        *make_daily_rows("jumps", "2024-03-29", 12),
        *make_daily_rows("always high", "2024-03-01", 12),
        *make_daily_rows("always high", "2024-03-29", 12),
        *make_daily_rows("too long ago", "2024-02-29", 1),
        *make_daily_rows("too long ago", "2024-03-29", 12),
    ]
    alerts_df = trends.detect_fraud_rate_spikes(make_df(spark, SCHEMA, rows))
    assert_same_rows(
        alerts_df.select("category", "expected_fraud"), [("jumps", 100 * 1.5 / 101)]
    )
