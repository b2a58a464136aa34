"""Tests for the models on held-out data and edge cases."""

import math
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from cardsift.layout import EVENT_TIME_COL
from cardsift.models import anomaly, forecast, fraud, queries, scorecard, segments
from cardsift.models.scorecard import Scorecard
from cardsift.sources import datasets
from cardsift.sources.tables import DELIVERIES, HISTORY
from tests import awkward
from tests.support import (
    add_parquet_file,
    assert_same_rows,
    at,
    make_df,
    delete_last_commit,
    collect_rows,
    run_sql,
    get_sample_data_dir,
)

SPLIT = queries.BACKTEST_SPLIT


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def auc(pdf: pd.DataFrame, score_col: str = "score") -> float:
    """Compute ROC AUC from the rank sum of the fraud rows (Mann-Whitney U)."""
    is_fraud = pdf.is_fraud == 1
    n_pos, n_neg = is_fraud.sum(), (~is_fraud).sum()
    return (pdf[score_col].rank()[is_fraud].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


@pytest.fixture(scope="module")
def generated(spark):
    return HISTORY.read(spark, get_sample_data_dir("sf0.1"))


@pytest.fixture(scope="module")
def backtest(generated, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("backtest")
    return output_dir, *fraud.backtest(generated, SPLIT, str(output_dir))


def test_scorecard_auc_and_calibration_on_holdout(spark, generated, backtest):
    output_dir, _, scored_df = backtest
    scored_pdf = to_pandas(scored_df.drop("features", "points"))
    assert len(scored_pdf) == generated.where(col(EVENT_TIME_COL) >= SPLIT).count()
    assert auc(scored_pdf) > 0.85
    assert scored_pdf.score.mean() == pytest.approx(
        (scored_pdf.is_fraud == 1).mean(), rel=0.25
    )
    metrics = datasets.read_dataset(spark, str(output_dir / "quality")).first()
    assert metrics.auc == pytest.approx(auc(scored_pdf), abs=1e-12)


def test_scorecard_save_load_round_trip(spark, backtest):
    output_dir, model, _ = backtest
    loaded = Scorecard.load(spark, str(output_dir / "model"))
    assert loaded.baseline == model.baseline
    assert_same_rows(loaded.points, collect_rows(model.points))


def test_high_cardinality_feature_gets_points_per_category(spark):
    rows = [(0, {"category": f"common {n}"}) for n in range(300) for _ in range(5)]
    rows += [(1, {"category": "rare"})] * 4
    train_df = make_df(spark, "is_fraud int, features struct<category: string>", rows)
    model = scorecard.train(train_df)
    assert model.points.count() == 301
    scores = dict(model.score(train_df).groupBy("is_fraud").avg("score").collect())
    assert scores[1] > 5 * scores[0]
    assert 1500 * scores[0] + 4 * scores[1] == pytest.approx(4, rel=1e-3)


def test_explanations_list_top_feature_contributions(backtest):
    _, model, scored_df = backtest
    expected = []
    points = {
        (name, value): weight for name, value, weight in collect_rows(model.points)
    }
    high_score_df = scored_df.where("score >= 0.3").select(
        "trans_num", "features", "score"
    )
    for trans_num, features, score in collect_rows(high_score_df):
        terms = sorted(
            (
                (points.get((name, value), 0), name, value)
                for name, value in features.items()
            ),
            reverse=True,
        )
        assert math.log(score / (1 - score)) == pytest.approx(
            model.baseline + sum(term[0] for term in terms)
        )
        top_positive_terms = [term for term in terms[:3] if term[0] > 0]
        expected += [
            (trans_num, n + 1, name, value, math.exp(weight))
            for n, (weight, name, value) in enumerate(top_positive_terms)
        ]
    reasons_df = fraud.explain_scores(scored_df, min_score=0.3)
    assert expected
    assert_same_rows(
        reasons_df.select("trans_num", "position", "feature", "value", "odds_factor"),
        expected,
    )


def test_holdout_labels_do_not_leak_into_scores(spark, awkward_dir, tmp_path):
    history_df = HISTORY.read(spark, awkward_dir)
    relabelled_df = history_df.withColumn(
        "is_fraud", when(col(EVENT_TIME_COL) >= SPLIT, 1).otherwise(col("is_fraud"))
    )
    scored_dfs = (
        fraud.backtest(df, SPLIT, str(tmp_path / str(n)))[1]
        for n, df in enumerate((history_df, relabelled_df))
    )
    expected, actual = (np.sort(to_pandas(scored_df).score) for scored_df in scored_dfs)
    assert len(expected) > 100 and expected == pytest.approx(actual, abs=1e-6)


@pytest.mark.parametrize(
    "labels", [[], [0, 2], [1]], ids=["no rows", "no fraud", "only fraud"]
)
def test_empty_or_single_class_training_gives_constant_probability(
    spark, labels, tmp_path
):
    train_df = make_df(
        spark,
        "is_fraud int, features struct<a: string>",
        [(label, {"a": "x"}) for label in labels],
    )
    scorecard.train(train_df).save(str(tmp_path))
    model = Scorecard.load(spark, str(tmp_path))
    test_df = make_df(spark, "features struct<a: string>", [({"a": "unseen"},)])
    test_df = model.score(test_df)
    assert 0 < test_df.first().score < 1
    assert fraud.explain_scores(test_df, min_score=0).isEmpty()


def test_evaluation_metrics(spark):
    scored_df = make_df(
        spark, "is_fraud int, score double", [(1, 0.9), (0, 0.5), (1, 0.5), (2, 0.1)]
    )
    assert_same_rows(fraud.quality(scored_df), [(4, 2, 0.875, (1 + 2 / 3) / 2, 0.13)])


def test_tiny_scores_are_ranked_exactly(spark):
    scored_df = make_df(
        spark,
        "is_fraud int, score double",
        [(0, 1e-9), (1, 2e-9), (0, 3e-9), (1, 4e-9)],
    )
    assert_same_rows(
        fraud.quality(scored_df).select("auc", "average_precision"), [(0.75, 5 / 6)]
    )


def test_streaming_scores_meet_minimum_auc(spark):
    scored_pdf = to_pandas(
        queries.stream_score_deliveries(spark, get_sample_data_dir("sf0.1"))
    )
    assert auc(scored_pdf.dropna(subset=["is_fraud"])) > 0.78


def test_stream_scores_each_payment_exactly_once_across_restarts(spark, tmp_path):
    data_dir = str(tmp_path / "data")
    job_dir = tmp_path / "job"
    deliveries = awkward.make_delivery_rows()
    add_parquet_file(HISTORY, data_dir, awkward.history_rows())
    add_parquet_file(DELIVERIES, data_dir, deliveries)
    first_run_rows = collect_rows(
        queries.stream_score_deliveries(spark, data_dir, str(job_dir))
    )
    payments_sql = """
        SELECT trans_num, cc_num FROM raw_transactions
        WHERE cc_num <> '' AND regexp_full_match(amt, ' *[+-]?[0-9.]+(e2)? *')
    """
    assert_same_rows(
        [row[:2] for row in first_run_rows],
        collect_rows(run_sql(data_dir, payments_sql)),
    )
    assert all(0 <= row[-1] <= 1 for row in first_run_rows)

    # Redelivered rows with different labels get the same scores, even though the history has grown.
    delete_last_commit(job_dir)
    add_parquet_file(HISTORY, data_dir, awkward.history_rows(seed=9))
    add_parquet_file(
        DELIVERIES, data_dir, [row | {"is_fraud": "1"} for row in deliveries]
    )
    result_df = queries.stream_score_deliveries(spark, data_dir, str(job_dir)).drop(
        "is_fraud"
    )
    assert_same_rows(result_df, [(*row[:3], row[4]) for row in first_run_rows] * 2)


def test_anomaly_scores_outperform_amount_baseline(generated):
    scored_pdf = to_pandas(anomaly.anomaly_scores(generated, ["amt", "is_fraud"]))
    assert len(scored_pdf) == generated.count()
    assert auc(scored_pdf) > max(0.8, auc(scored_pdf, "amt"))


def test_anomaly_scores_are_unsupervised_and_equal_for_duplicates(spark, awkward_dir):
    unlabelled_df = HISTORY.read(spark, awkward_dir).drop("is_fraud")
    scored_df = anomaly.anomaly_scores(unlabelled_df, unlabelled_df.columns)
    assert np.isfinite(to_pandas(scored_df).score).all()
    assert_same_rows(scored_df.drop("score"), collect_rows(unlabelled_df))
    assert scored_df.distinct().count() == unlabelled_df.distinct().count()


def test_segments_explain_most_of_the_variance(generated):
    cards_pdf = to_pandas(segments.card_segments(generated))
    features = cards_pdf.iloc[:, 1:6]
    z_scores = (features - features.mean()) / features.std()
    residuals = z_scores - z_scores.groupby(cards_pdf.segment).transform("mean")
    assert (residuals**2).to_numpy().sum() < 0.4 * (z_scores**2).to_numpy().sum()
    spend = cards_pdf.groupby("segment").mean_log_amt.mean()
    assert list(spend.index) == [0, 1, 2, 3, 4] and spend.is_monotonic_increasing


def test_card_features_and_segments_with_fewer_distinct_points_than_clusters(spark):
    ddl = f"cc_num string, amt double, {EVENT_TIME_COL} timestamp"
    night = at("2024-01-01 05:59:59")
    noon = at("2024-01-01 12:00:00")
    same_profile_rows = [
        (card, amt, time) for card in "ab" for amt, time in ((-3.0, night), (0.0, noon))
    ]
    features = (math.log(2), 0.5, 0.0, 0.5, 0.0)
    assert_same_rows(
        segments.card_segments(make_df(spark, ddl, same_profile_rows)),
        [("a", *features, 0), ("b", *features, 0)],
    )
    mixed_df = make_df(
        spark, ddl, [*same_profile_rows, ("c", 90.0, noon), ("timeless", 1.0, None)]
    )
    assert_same_rows(
        segments.card_segments(mixed_df).select("cc_num", "segment"),
        [("a", 0), ("b", 0), ("c", 1)],
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_outperforms_seasonal_naive_baseline(spark, scale):
    history_df = HISTORY.read(spark, get_sample_data_dir(scale))
    events_pdf = to_pandas(history_df.select("category", EVENT_TIME_COL).dropna())
    counts = events_pdf.groupby(["category", events_pdf[EVENT_TIME_COL].dt.date]).size()
    result_pdf = to_pandas(forecast.backtest_volume(history_df))
    start = events_pdf[EVENT_TIME_COL].max().date() - timedelta(days=13)
    assert (
        len(result_pdf)
        == 14
        * events_pdf[events_pdf[EVENT_TIME_COL].dt.date < start].category.nunique()
    )
    keys = list(zip(result_pdf.category, result_pdf.day))
    assert list(result_pdf.actual) == [counts.get(key, 0) for key in keys]
    naive_forecast = [
        counts.get((category, start + timedelta((day - start).days % 7 - 7)), 0)
        for category, day in keys
    ]
    error, naive_error = (
        (result_pdf.actual - pred).abs().sum()
        for pred in (result_pdf.forecast, naive_forecast)
    )
    assert error < 0.85 * naive_error


def test_forecast_retains_old_history_and_adapts_to_level_shift(spark):
    start = at("2023-01-01 12:00:00")
    daily_counts = [5] * 250 + [20] * 150
    rows = [
        ("fuel", start + timedelta(day))
        for day, count in enumerate(daily_counts)
        for _ in range(count)
    ]
    rows += [("closed long ago", start)] * 3
    result_df = forecast.backtest_volume(
        make_df(spark, f"category string, {EVENT_TIME_COL} timestamp", rows)
    )
    means = dict(result_df.groupBy("category").avg("forecast").collect())
    assert 0 < means["closed long ago"] < 0.01 and means["fuel"] == pytest.approx(
        20, rel=0.25
    )


def test_forecast_ignores_outlier_day_and_holdout_period(spark):
    start = at("2024-01-01 12:00:00")
    daily_counts = {day: 20 if day % 7 == 5 else 10 for day in range(70)}
    daily_counts |= {30: 900} | dict.fromkeys(range(60, 70), 1)
    rows = [
        ("fuel", start + timedelta(day))
        for day, count in daily_counts.items()
        for _ in range(count)
    ]
    rows += [("new", start + timedelta(69)), ("timeless", None)]
    result_df = forecast.backtest_volume(
        make_df(spark, f"category string, {EVENT_TIME_COL} timestamp", rows)
    )
    expected = [
        (
            "fuel",
            (start + timedelta(day)).date(),
            daily_counts[day],
            20.0 if day % 7 == 5 else 10.0,
        )
        for day in range(56, 70)
    ]
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize(
    "name",
    [
        "fraud_classifier",
        "explain_fraud_scores",
        "anomaly_scores",
        "card_segments",
        "volume_forecast",
    ],
)
def test_models_return_no_rows_for_empty_history(spark, empty_dir, name):
    assert getattr(queries, name)(spark, empty_dir).isEmpty()
