"""Fraud trends over time. Window functions run on daily or hour-of-week aggregates, not raw rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    sequence,
    sqrt,
    try_divide,
    unix_date,
)

from cardsift.functions.clock import (
    SECONDS_PER_DAY,
    WEEKDAYS,
    seconds_between,
    utc_date,
    utc_hour,
    utc_month,
    weekday_name,
)
from cardsift.functions.measures import (
    fraud_count_aggs,
    fraud_rate,
    is_fraud,
    percent,
    sum_aggs,
    total,
)
from cardsift.layout import EVENT_TIME_COL
from cardsift.operators.shapes import labels, fill_missing_days
from cardsift.plans.corrections import relabel


def daily_trend(transactions: DataFrame) -> DataFrame:
    """Return daily fraud totals with missing days filled in and a trailing seven-day fraud rate."""
    daily_df = (
        transactions.filter(col(EVENT_TIME_COL).isNotNull())
        .groupBy(utc_date(col(EVENT_TIME_COL)).alias("day"))
        .agg(
            *fraud_count_aggs(), total(col("amt"), where=is_fraud()).alias("fraud_amt")
        )
    )
    window_7d = Window.orderBy("day").rowsBetween(-6, 0)
    rolling_rate = percent(
        F.sum("total_fraud").over(window_7d), F.sum("transactions").over(window_7d)
    )
    return fill_missing_days(daily_df).withColumn("fraud_rate_7d_pct", rolling_rate)


def detect_fraud_rate_spikes(
    transactions: DataFrame,
    lookback_days: int = 28,
    z_threshold: float = 3,
    min_fraud_count: int = 3,
) -> DataFrame:
    """Return the days on which a category's fraud far exceeded its baseline over `lookback_days`.

    `z_score` is the excess in binomial standard deviations. The baseline fraud count is smoothed
    by adding 0.5, so that a category with no prior fraud can still be scored.
    """
    daily_df = (
        transactions.filter(col(EVENT_TIME_COL).isNotNull())
        .groupBy("category", utc_date(col(EVENT_TIME_COL)).alias("day"))
        .agg(*fraud_count_aggs())
    )
    lookback_window = (
        Window.partitionBy("category")
        .orderBy(unix_date("day"))
        .rangeBetween(-lookback_days, -1)
    )
    baseline_rate = (F.sum("total_fraud").over(lookback_window) + 0.5) / (
        F.sum("transactions").over(lookback_window) + 1
    )
    expected_fraud = col("transactions") * baseline_rate
    z_score = (col("total_fraud") - expected_fraud) / sqrt(
        expected_fraud * (1 - baseline_rate)
    )
    return daily_df.withColumns(
        {"expected_fraud": expected_fraud, "z_score": z_score}
    ).filter((col("total_fraud") >= min_fraud_count) & (col("z_score") > z_threshold))


def weekday_hour_grid(transactions: DataFrame) -> DataFrame:
    """Return the fraud rate and its `lift` over the overall rate for all 168 hours of the week."""
    event_time = col(EVENT_TIME_COL)
    hourly_df = (
        transactions.filter(event_time.isNotNull())
        .groupBy(
            weekday_name(event_time).alias("day_of_week"),
            utc_hour(event_time).alias("hour_of_day"),
        )
        .agg(*fraud_count_aggs())
    )
    grid_df = labels(transactions.sparkSession, "day_of_week", WEEKDAYS).withColumn(
        "hour_of_day", explode(sequence(lit(0), lit(23)))
    )
    global_window = Window.partitionBy()
    overall_rate = percent(
        F.sum("total_fraud").over(global_window),
        F.sum("transactions").over(global_window),
    )
    return (
        hourly_df.unionByName(grid_df, allowMissingColumns=True)
        .groupBy("day_of_week", "hour_of_day")
        .agg(*sum_aggs("transactions", "total_fraud"))
        .select("*", fraud_rate(), try_divide(fraud_rate(), overall_rate).alias("lift"))
    )


def label_delay(
    transactions: DataFrame,
    label_updates: DataFrame,
    horizon_days: Sequence[int] = (7, 30, 90),
) -> DataFrame:
    """Report the delay from transaction to first fraud confirmation, by transaction month.

    Labels for recent months are still arriving, so their fraud rates are understated. Each
    `trans_num` is counted once, and negative delays are clamped to zero.
    """
    valid_df = transactions.dropna(subset=["trans_num", EVENT_TIME_COL])
    fraud_updates_df = label_updates.filter(is_fraud()).dropna(
        subset=["trans_num", "decided_at"]
    )
    first_event_df = valid_df.groupBy("trans_num").agg(
        F.min(EVENT_TIME_COL).alias(EVENT_TIME_COL)
    )
    first_confirmation_df = fraud_updates_df.groupBy("trans_num").agg(
        F.min("decided_at").alias("decided_at")
    )
    delay_seconds = greatest(
        seconds_between(col(EVENT_TIME_COL), col("decided_at")), lit(0)
    )
    return (
        first_event_df.join(first_confirmation_df, "trans_num")
        .groupBy(utc_month(col(EVENT_TIME_COL)).alias("month"))
        .agg(
            count("*").alias("confirmed"),
            *(
                count_if(delay_seconds <= days * SECONDS_PER_DAY).alias(
                    f"within_{days}_days"
                )
                for days in horizon_days
            ),
            (avg(delay_seconds) / SECONDS_PER_DAY).alias("mean_delay_days"),
        )
    )


def restated_by_category(
    transactions: DataFrame, label_updates: DataFrame
) -> DataFrame:
    """Compare reported and restated fraud per category, counting newly found and cleared cases."""
    labelled_df = transactions.select("trans_num", "category", "is_fraud")
    was_fraud = col("previous_is_fraud") == 1
    return (
        relabel(labelled_df, label_updates)
        .groupBy("category")
        .agg(
            count("*").alias("transactions"),
            count_if(was_fraud).alias("reported_fraud"),
            count_if(~was_fraud & is_fraud()).alias("newly_found"),
            count_if(was_fraud & ~is_fraud()).alias("cleared"),
            count_if(is_fraud()).alias("total_fraud"),
        )
        .withColumn("reported_rate_pct", percent("reported_fraud", "transactions"))
        .select("*", fraud_rate())
    )
