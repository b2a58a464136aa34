"""Tests that skew-aware operators match plain Spark results without creating oversized tasks."""

import random
from unittest import mock

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    lag,
    lit,
    nullif,
    repeat,
    struct,
    timestamp_seconds,
)

from cardsift.detection import behaviour
from cardsift.layout import EVENT_TIME_COL
from cardsift.operators import skew
from cardsift.operators.joins import SaltedRows, fits_broadcast, lookup_join
from cardsift.operators.ranking import top_per_group
from cardsift.operators.timeline import MAX, MIN, SUM, SkewAwareWindow
from cardsift.sources import datasets
from tests.support import (
    assert_same_rows,
    make_df,
    get_executed_plan,
    collect_rows,
    session_setting,
)

SCHEMA = "card string, time int, id string, amt bigint"


def ordered_card_window():
    return Window.partitionBy("card").orderBy("time", "id")


def make_skewed_rows(shape: str) -> list[tuple]:
    """Generate 3000 rows. In skewed shapes, a third share a card, a card and time, or all values."""
    rng = random.Random(0)

    def make_random_row(card: str) -> tuple:
        time = rng.choice((None, *range(200)))
        row_id = rng.choice((None, "é", "z", str(rng.random())))
        return card, time, row_id, rng.choice((None, 1, -2, 30))

    row_factory = {
        "no large key": lambda n: make_random_row(f"d{n % 300}"),
        "large card": lambda n: make_random_row("big"),
        "large instant": lambda n: ("big", 100, f"id{n}", 1),
        "many copies": lambda n: ("big", 100, "same", 1),
    }[shape]
    background_rows = [
        make_random_row("big" if n < 20 and shape != "no large key" else f"c{n % 400}")
        for n in range(2000)
    ]
    return rng.sample([*map(row_factory, range(1000)), *background_rows], 3000)


@pytest.fixture(params=["no large key", "large card", "large instant", "many copies"])
def rows(request, spark):
    return make_df(spark, SCHEMA, make_skewed_rows(request.param))


def largest_group_fraction(df, *key_cols) -> float:
    return (
        max(size for *_, size in collect_rows(df.groupBy(*key_cols).count()))
        / df.count()
    )


def test_with_previous_matches_lag(rows):
    rows = rows.drop("amt")
    actual = SkewAwareWindow(rows, ["card"], ["time", "id"]).with_previous(
        rows, distinct=True
    )
    expected = rows.distinct().withColumn(
        "previous", lag(struct("time", "id")).over(ordered_card_window())
    )
    assert_same_rows(actual, collect_rows(expected))


def test_min_and_max_cover_all_rows_per_key(rows):
    rows = rows.select(
        "card", "time", "id", col("id").alias("low"), col("amt").alias("high")
    )
    window = SkewAwareWindow(rows, ["card"], ["time", "id"])
    actual = window.with_previous(rows, extremes={"low": MIN, "high": MAX}).drop(
        "previous"
    )
    card_window = Window.partitionBy("card")
    expected = rows.withColumns(
        {"low": F.min("low").over(card_window), "high": F.max("high").over(card_window)}
    )
    assert_same_rows(actual, collect_rows(expected))


def test_window_scales_to_thousands_of_slices(spark):
    """Slice lookup takes 13 steps per row at this scale and must not stall the optimizer."""
    df = spark.range(100_000).select(lit("big").alias("card"), col("id").alias("time"))
    with session_setting(spark, "spark.sql.shuffle.partitions", "2000"):
        actual = SkewAwareWindow(df, ["card"], ["time"]).with_previous(df)
        assert actual.filter("previous.time = time - 1").count() == 99_999


def test_running_totals_include_ties(rows):
    rows = rows.withColumn("top", col("amt"))
    actual = SkewAwareWindow(rows, ["card"], ["time", "id"]).with_running(
        rows, {"amt": SUM, "top": MAX}
    )
    expected = rows.withColumns(
        {
            "amt": F.sum("amt").over(ordered_card_window()),
            "top": F.max("top").over(ordered_card_window()),
        }
    )
    assert_same_rows(actual, collect_rows(expected))


def test_preceding_totals_with_slice_boundaries_from_another_dataframe(rows):
    totals_by_time = rows.groupBy("card", "time").agg(F.sum("amt").alias("amt"))
    actual = SkewAwareWindow(rows, ["card"], ["time"]).with_earlier(
        totals_by_time, {"amt": SUM}
    )
    preceding_window = (
        Window.partitionBy("card")
        .orderBy("time")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    assert_same_rows(
        actual,
        collect_rows(
            totals_by_time.withColumn("amt", F.sum("amt").over(preceding_window))
        ),
    )


def test_as_of_matches_cumulative_sum(rows):
    probe_df = rows.drop("amt").select("*", skew.origin())
    window = SkewAwareWindow(probe_df, ["card"], ["time", skew.ORIGIN])
    actual = window.as_of(probe_df, rows, {"amt": SUM}).drop(skew.ORIGIN)
    expected = rows.withColumn(
        "amt", F.sum("amt").over(Window.partitionBy("card").orderBy("time"))
    )
    assert_same_rows(actual, collect_rows(expected))


@pytest.mark.parametrize("shape", ["large card", "large instant"])
def test_hot_key_is_split_into_small_slices(spark, shape):
    df = make_df(spark, SCHEMA, make_skewed_rows(shape))
    sliced_df = SkewAwareWindow(df, ["card"], ["time", "id"])._placed(df)
    assert largest_group_fraction(df, "card") > 0.33
    assert largest_group_fraction(sliced_df, "card", "_slice") < 0.05


@pytest.mark.parametrize("signal", [behaviour.velocity, behaviour.card_testing])
def test_slices_stay_balanced_at_end_of_burst(spark, signal):
    burst_df = spark.range(3000).select(
        lit("big").alias("cc_num"),
        col("id").cast("string").alias("trans_num"),
        timestamp_seconds("id").alias(EVENT_TIME_COL),
        lit(1.0).alias("amt"),
    )
    with mock.patch.object(
        SkewAwareWindow, "_placed", autospec=True, side_effect=SkewAwareWindow._placed
    ) as spy:
        signal(burst_df)
    window, rows_and_events = spy.call_args.args
    assert largest_group_fraction(window._placed(rows_and_events), "_slice") < 0.1


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_skewed_partition_is_written_by_multiple_tasks(spark, tmp_path, adaptive):
    df = spark.range(0, 80_000, numPartitions=8).withColumn("category", lit("large"))
    with (
        session_setting(spark, "spark.sql.adaptive.enabled", adaptive),
        session_setting(
            spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k"
        ),
    ):
        datasets.write_dataset(df, str(tmp_path / "dataset"), ["category"])
    assert len(list(tmp_path.rglob("*.parquet"))) == 8


def test_window_without_hot_keys_uses_one_shuffle_and_no_join(spark):
    df = make_df(spark, SCHEMA, make_skewed_rows("no large key"))
    plan = get_executed_plan(
        SkewAwareWindow(df, ["card"], ["time", "id"]).with_previous(df, distinct=True)
    )
    assert plan.count("Exchange") == 1 and "Join" not in plan


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, how, no_broadcast):
    df = make_df(spark, SCHEMA, make_skewed_rows("many copies"))
    lookup_df = make_df(
        spark, "id string, found int", [("same", 1), ("z", 2), ("unused", 3), (None, 4)]
    )
    actual = lookup_join(df, lookup_df, ["id"], how)
    assert "_salt" in get_executed_plan(actual)
    assert_same_rows(actual, collect_rows(df.join(lookup_df, "id", how)))


def test_salting_distributes_duplicates_and_null_keys(spark):
    df = spark.range(0, 6000, numPartitions=12).select(
        nullif(col("id") % 2, lit(0)).alias("key")
    )
    assert largest_group_fraction(SaltedRows(df, ["key"]).rows, "key", "_salt") < 0.05


def test_salting_distributes_hot_key_from_single_input_partition(spark):
    df = spark.range(0, 6000, numPartitions=1).withColumn("key", lit(1))
    assert largest_group_fraction(SaltedRows(df, ["key"]).rows, "key", "_salt") < 0.05


def test_input_without_hot_keys_is_scanned_once(spark, tmp_path):
    stored_df = datasets.overwrite_and_read(
        make_df(spark, SCHEMA, make_skewed_rows("no large key")), str(tmp_path)
    )
    running_totals = SkewAwareWindow(stored_df, ["card"], ["time", "id"]).with_running(
        stored_df, {"amt": SUM}
    )
    assert get_executed_plan(running_totals).count("FileScan") == 1


def test_fits_broadcast_depends_on_size_in_bytes(spark):
    def make_nested_df(string_length: int):
        return spark.range(100).select(
            struct(array(repeat(lit("x"), string_length))).alias("nested")
        )

    assert fits_broadcast(make_nested_df(10))
    assert not fits_broadcast(make_nested_df(200_000))


def test_top_per_group_applies_limit_before_shuffle(spark):
    plan = get_executed_plan(
        top_per_group(
            make_df(spark, SCHEMA, make_skewed_rows("large card")), ["card"], ["amt"], 3
        )
    )
    assert "WindowGroupLimit" in plan.split("Exchange")[1]
