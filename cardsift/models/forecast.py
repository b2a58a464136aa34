"""Forecast daily volume per category, as a baseline for spotting unusually small or large loads.

A trend and weekly seasonality are fitted to the total across all categories. Each category gets its
share of that total, adjusted by its own seasonality to the extent that it has enough rows to
estimate one. Training uses all earlier days, with older days and outliers downweighted. Days are
represented as days since the Unix epoch.
"""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    date_from_unix_date,
    explode,
    lit,
    pmod,
)

from cardsift.functions.clock import SECONDS_PER_DAY, time_bucket_index
from cardsift.functions.measures import total
from cardsift.layout import EVENT_TIME_COL
from cardsift.operators.shapes import create_local_df
from cardsift.sources.workspace import checkpoint

# Exponential decay: a day's weight halves each time it ages by this many days.
HALF_LIFE_DAYS = 120

# The trend is shrunk by half when it is estimated from this many days of history.
TREND_DAYS = 28

# A category's own seasonality gets half weight once it has this many rows on a weekday.
SEASONALITY_PRIOR_ROWS = 200

# A day is downweighted as an outlier once its row count is this many times above or below the
# median for the same weekday in the nearest weeks. The median soon adapts to a lasting level shift.
ABNORMAL_FACTOR = 2.5
NEAREST_WEEKS = 5


def backtest_volume(transactions_df: DataFrame, horizon_days: int = 14) -> DataFrame:
    """Forecast the last `horizon_days` days from earlier data, alongside the `actual` counts."""
    day = (
        time_bucket_index(col(EVENT_TIME_COL), SECONDS_PER_DAY).cast("int").alias("day")
    )
    counts_df = checkpoint(
        transactions_df.dropna(subset=[EVENT_TIME_COL]).groupBy("category", day).count()
    )
    last_day = counts_df.agg(F.max("day")).first()[0] or 0
    horizon = range(last_day - horizon_days + 1, last_day + 1)
    forecasts_df = _forecast_by_category(
        counts_df.filter(col("day") < horizon.start), horizon
    )
    return forecasts_df.join(counts_df, ["category", "day"], "left").select(
        "category",
        date_from_unix_date("day").alias("day"),
        coalesce("count", lit(0)).alias("actual"),
        "forecast",
    )


def _forecast_by_category(counts_df: DataFrame, horizon: range) -> DataFrame:
    day = col("day")
    days, volumes = _build_daily_series(
        dict(counts_df.groupBy("day").sum("count").collect()), horizon.start
    )
    weights = _weights(days, volumes)
    total_forecast = lit(_forecast_total_volume(days, volumes, weights, horizon))[
        day - horizon.start
    ]

    # The weights are small enough to broadcast: one row per calendar day.
    day_weights = zip(days.tolist(), weights.tolist())
    weighted_df = counts_df.join(
        broadcast(
            create_local_df(
                counts_df.sparkSession, day_weights, "day int, weight double"
            )
        ),
        "day",
    )
    weekday = pmod(day, lit(7))
    weighted_count = col("count") * col("weight")
    weekday_counts = array(*(total(weighted_count, weekday == i) for i in range(7)))
    share = total(weighted_count) / (float(volumes @ weights) or 1.0)
    category_stats_df = weighted_df.groupBy("category").agg(
        share.alias("share"), weekday_counts.alias("seen")
    )

    weekday_totals = lit(np.bincount(days % 7, volumes * weights, 7).tolist())
    expected_count = col("share") * weekday_totals[weekday]
    seasonal_factor = (col("seen")[weekday] + SEASONALITY_PRIOR_ROWS) / (
        expected_count + SEASONALITY_PRIOR_ROWS
    )
    return category_stats_df.withColumn("day", explode(lit(list(horizon)))).select(
        "category",
        "day",
        (total_forecast * col("share") * seasonal_factor).alias("forecast"),
    )


def _build_daily_series(
    daily_totals: Mapping[int, int], end_day: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the days before `end_day` and their row counts, zero-filling up to six days per gap.

    The rest of a longer gap is treated as missing data, such as the years after a misdated row.
    """
    days = {
        day + offset
        for day in daily_totals
        for offset in range(7)
        if day + offset < end_day
    }
    days = sorted(days or [end_day - 1])
    return np.array(days), np.array([daily_totals.get(day, 0) for day in days], float)


def _weights(days: np.ndarray, volumes: np.ndarray) -> np.ndarray:
    """Weight each day by recency, and downweight outliers.

    Add-one smoothing keeps weekdays that normally have no rows from being treated as outliers.
    """
    baseline = np.empty(len(days))
    for weekday in range(7):
        indices = np.flatnonzero(days % 7 == weekday)
        for week, index in enumerate(indices):
            window_start = max(
                min(week - NEAREST_WEEKS // 2, len(indices) - NEAREST_WEEKS), 0
            )
            baseline[index] = np.median(
                volumes[indices[window_start : window_start + NEAREST_WEEKS]]
            )
    deviation = np.log((volumes + 1) / (baseline + 1)) / np.log(ABNORMAL_FACTOR)
    return 0.5 ** ((days[-1] - days) / HALF_LIFE_DAYS) * np.exp(-(deviation**4))


def _forecast_total_volume(
    days: np.ndarray, volumes: np.ndarray, weights: np.ndarray, horizon: range
) -> list[float]:
    """Forecast each day's total row count as its weekday's mean times a regularized trend."""
    weights = np.maximum(weights, np.finfo(float).tiny)
    weight_sums = np.bincount(days % 7, weights, 7)
    volume_sums = np.bincount(days % 7, weights * volumes, 7)
    weekday_means = np.divide(
        volume_sums,
        weight_sums,
        out=np.full(7, volume_sums.sum() / weight_sums.sum()),
        where=weight_sums > 0,
    )
    baseline = weekday_means[days % 7]
    deseasonalized = np.divide(
        volumes, baseline, out=np.ones(len(days)), where=baseline > 0
    )
    mean_day = np.average(days, weights=weights)
    regularized_sum_sq = weights @ (days - mean_day) ** 2 + TREND_DAYS**3 / 12
    slope = weights @ ((days - mean_day) * (deseasonalized - 1)) / regularized_sum_sq
    return [
        float(weekday_means[day % 7] * max(1 + slope * (day - mean_day), 0))
        for day in horizon
    ]
