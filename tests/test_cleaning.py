"""Unit tests for type casting, null handling, time features and the outlier filter."""

from datetime import datetime

import pytest
from pyspark.errors import PySparkException

from cardsift.config import ConfigError, Rules, Settings
from cardsift.layout import EVENT_TIME_COL
from cardsift.operators import cleaning, outliers
from cardsift.operators.conform import cast_to_schema
from cardsift.plans import curation
from tests.support import assert_same_rows, at, make_df, collect_rows

INFINITY = float("inf")


def amounts_without_outliers(spark, amounts, threshold=3):
    df = make_df(spark, "amt double", [(amount,) for amount in amounts]).repartition(3)
    return sorted(
        amount
        for (amount,) in collect_rows(outliers.drop_outliers(df, "amt", threshold))
    )


def test_hours_map_to_six_hour_periods(spark):
    timestamps = [
        at(f"2024-07-01 {hour:02}:40:00") for hour in (0, 5, 6, 11, 12, 17, 18, 23)
    ]
    enriched_df = cleaning.add_time_features(
        make_df(spark, f"{EVENT_TIME_COL} timestamp", [(ts,) for ts in timestamps])
    )
    assert [row[-1] for row in collect_rows(enriched_df)] == [
        period for period in ("Madrugada", "Manhã", "Tarde", "Noite") for _ in range(2)
    ]


def test_null_timestamp_defaults_to_night_period(spark):
    enriched_df = cleaning.add_time_features(
        make_df(spark, f"{EVENT_TIME_COL} timestamp", [(None,)])
    )
    assert collect_rows(enriched_df) == [(None, None, "Unknown", "Noite")]


def test_drops_rows_with_null_or_nan_in_critical_column(spark):
    df = make_df(
        spark,
        "cc_num string, amt double",
        [("1", 50.0), (None, 75.0), ("3", float("nan")), ("", 1.0)],
    )
    assert collect_rows(cleaning.drop_incomplete(df, ["cc_num", "amt"])) == [
        ("1", 50.0),
        ("", 1.0),
    ]
    assert cleaning.drop_incomplete(df, []).count() == 4


def test_missing_critical_column_raises_config_error(spark):
    with pytest.raises(ConfigError, match="is_fraud"):
        cleaning.drop_incomplete(make_df(spark, "amt double", []), ["amt", "is_fraud"])


def test_defaults_fill_only_null_or_nan_and_skip_missing_columns(spark, rules):
    df = make_df(
        spark,
        "merchant string, lat double",
        [("Shop", 1.5), (None, None), ("Shop", float("nan"))],
    )
    filled_df = cleaning.fill_defaults(df, rules.defaults)
    assert collect_rows(filled_df) == [
        ("Shop", 1.5),
        ("Desconhecido", 0.0),
        ("Shop", 0.0),
    ]


def test_outlier_filter_drops_single_large_amount(spark):
    assert amounts_without_outliers(spark, [75.0] * 20 + [8999.99]) == [75.0] * 20


def test_outlier_filter_is_two_sided(spark):
    assert amounts_without_outliers(spark, [1.0] * 40 + [-900.0, 900.0]) == [1.0] * 40


def test_outlier_bounds_are_inclusive_and_use_sample_stddev(spark):
    assert amounts_without_outliers(spark, [-1.0, 0.0, 1.0], threshold=1) == [
        -1.0,
        0.0,
        1.0,
    ]


@pytest.mark.parametrize("amounts", [[], [5.0], [0.1] * 1000, [-1e308, 1e308]])
def test_outlier_filter_keeps_all_rows_when_stddev_is_zero_or_undefined(spark, amounts):
    assert amounts_without_outliers(spark, amounts, threshold=0.1) == amounts


def test_null_and_non_finite_values_are_dropped_without_affecting_bounds(spark):
    assert amounts_without_outliers(
        spark, [1.0, 2.0, INFINITY, -INFINITY, float("nan"), None]
    ) == [1.0, 2.0]


def test_outlier_bounds_are_computed_after_dropping_incomplete_rows(
    spark, rules, schema
):
    rows = [("1", "75", "0")] * 20 + [("1", "9000", "0")] + [(None, "1e9", "0")]
    raw_df = make_df(spark, "cc_num string, amt string, is_fraud string", rows)
    assert curation.curate(raw_df, Settings(), rules, schema).count() == 20
    no_filter_settings = Settings(use_z_score_filter=False)
    assert curation.curate(raw_df, no_filter_settings, rules, schema).count() == 21


def test_outlier_rules_support_any_numeric_column(spark, schema):
    rows = [("1", "1")] * 30 + [("500", "1"), ("1", "500")]
    raw_df = make_df(spark, "amt string, city_pop string", rows)
    outlier_rules = Rules(outlier_thresholds={"amt": 3, "city_pop": 3})
    assert_same_rows(
        curation.curate(raw_df, Settings(), outlier_rules, schema), [(1.0, 1)] * 30
    )


def test_date_and_time_columns_override_existing_timestamp(spark, schema):
    ddl = f"trans_date string, trans_time string, {EVENT_TIME_COL} string"
    rows = [
        ("2024-01-02", "03:04:05", "2020-01-01 00:00:00"),
        ("", "03:04:05", "2020-01-01 00:00:00"),
    ]
    assert collect_rows(cast_to_schema(make_df(spark, ddl, rows), schema)) == [
        (datetime(2024, 1, 2, 3, 4, 5),),
        (None,),
    ]


def test_undeclared_columns_pass_through_as_strings_even_with_dotted_names(
    spark, schema
):
    typed_df = cast_to_schema(
        make_df(spark, "`till.no` string, zip string", [("007", "007"), ("", "")]),
        schema,
    )
    assert typed_df.columns == ["till.no", "zip"] and collect_rows(typed_df) == [
        ("007", 7),
        (None, None),
    ]


def test_strict_cast_rejects_malformed_values_but_allows_null_or_empty(spark, schema):
    missing_values_df = make_df(spark, "zip string", [("",), (None,)])
    assert collect_rows(cast_to_schema(missing_values_df, schema, strict=True)) == [
        (None,),
        (None,),
    ]
    with pytest.raises(
        PySparkException, match="zip holds a value that is no valid int"
    ):
        cast_to_schema(
            make_df(spark, "zip string", [("1.5",)]), schema, strict=True
        ).collect()


def test_publication_drops_internal_columns_and_fills_missing_partition_values(spark):
    ddl = "category string, job string, last string, "
    ddl += "acct_num string, profile string, time_diff int"
    published_df = cleaning.prepare_for_publication(
        make_df(spark, ddl, [("", None, None, "1", "p", 5)]), ["job"]
    )
    assert published_df.first().asDict() == {
        "category": "desconhecido",
        "job": "desconhecido",
        "last": None,
    }
