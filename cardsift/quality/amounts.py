"""Amount outlier analysis: outlier filter impact, alternative detection methods and drift."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, lit, ln, try_divide, when

from cardsift.functions.measures import (
    bucket_index,
    fraud_count_aggs,
    is_fraud,
    percent,
    total,
)
from cardsift.operators import outliers
from cardsift.operators.joins import lookup_join
from cardsift.operators.shapes import aggregate_to_rows, create_local_df
from cardsift.operators.timeline import SUM, SkewAwareWindow
from cardsift.sources.workspace import checkpoint

# Edges of the amount buckets used to measure drift.
DRIFT_EDGES = (0, 10, 25, 50, 100, 250, 1000)


def measure_filter_impact(
    transactions_df: DataFrame, thresholds: Sequence[int] = range(1, 6)
) -> DataFrame:
    """Measure how many rows and how much fraud each z-score threshold would exclude from reports."""
    amt = col("amt")
    amt_stats = outliers.compute_column_stats(transactions_df, "amt")

    def build_threshold_aggs(threshold: int) -> list[Column]:
        is_removed = outliers.is_outlier(amt, amt_stats, threshold)
        kept_fraud_rate = percent(
            count_if(~is_removed & is_fraud()), count_if(~is_removed)
        )
        return [
            lit(threshold).alias("threshold"),
            count_if(is_removed).alias("rows_removed"),
            count_if(is_removed & is_fraud()).alias("fraud_removed"),
            total(amt, where=is_removed & is_fraud()).alias("fraud_amt_removed"),
            kept_fraud_rate.alias("kept_fraud_rate_pct"),
        ]

    return aggregate_to_rows(transactions_df, map(build_threshold_aggs, thresholds))


def find_category_outliers(
    transactions_df: DataFrame, threshold: float = 3
) -> DataFrame:
    """Return the rows whose amount is an outlier within their category, with their `z_score`."""
    stats_df = transactions_df.groupBy("category").agg(
        outliers.mean_and_stddev(col("amt")).alias("spread")
    )
    z_score = try_divide(col("amt") - col("spread.mean"), "spread.stddev")
    return (
        lookup_join(transactions_df, checkpoint(stats_df), ["category"], "inner")
        .select(*transactions_df.columns, z_score.alias("z_score"))
        .filter(F.abs("z_score") > threshold)
    )


def compute_iqr_fences(
    transactions_df: DataFrame, iqr_multiplier: float = 3
) -> DataFrame:
    """Compute exact quartiles per category and count the rows outside the IQR fences.

    The fences lie `iqr_multiplier` interquartile ranges below Q1 and above Q3. Quartiles are
    observed amounts (no interpolation), found with a cumulative count over the distinct amounts.
    """
    amt, count = col("amt"), col("transactions")
    amount_counts_df = checkpoint(
        transactions_df.groupBy("category", "amt").agg(*fraud_count_aggs())
    )
    category_sizes_df = checkpoint(
        amount_counts_df.groupBy("category").agg(F.sum(count).alias("size"))
    )
    joined_df = lookup_join(
        amount_counts_df.withColumn("up_to", count),
        category_sizes_df,
        ["category"],
        "inner",
    )
    cumulative_df = SkewAwareWindow(
        amount_counts_df, ["category"], ["amt"]
    ).with_running(joined_df, {"up_to": SUM})
    quartiles_df = cumulative_df.groupBy("category").agg(
        *(
            F.min(when(col("up_to") * 4 >= col("size") * quartile, amt)).alias(name)
            for quartile, name in enumerate(("q1", "median", "q3"), start=1)
        )
    )
    margin = iqr_multiplier * (col("q3") - col("q1"))
    is_below = amt < col("q1") - margin
    is_above = amt > col("q3") + margin
    return (
        lookup_join(amount_counts_df, checkpoint(quartiles_df), ["category"], "inner")
        .groupBy("category")
        .agg(
            F.sum(count).alias("transactions"),
            *(F.max(name).alias(name) for name in ("q1", "median", "q3")),
            total(count, where=is_below).alias("rows_below"),
            total(count, where=is_above).alias("rows_above"),
            total(col("total_fraud"), where=is_below | is_above).alias("fraud_outside"),
        )
    )


def trim_outliers_iteratively(
    transactions_df: DataFrame, threshold: float = 3
) -> DataFrame:
    """Apply the z-score filter until it removes no more rows, and return stats for each iteration.

    Large outliers inflate the standard deviation and mask smaller ones. The input is scanned once:
    the remaining rows always form a range of amounts, so each iteration only needs the counts per
    amount.
    """
    amount_counts_df = checkpoint(
        transactions_df.groupBy("amt").agg(*fraud_count_aggs())
    )
    iterations = []
    stats = _compute_amount_stats(amount_counts_df, centre=0.0)
    while True:
        next_stats = stats
        if stats.stddev:
            margin = threshold * stats.stddev
            low = max(stats.low, stats.mean - margin)
            high = min(stats.high, stats.mean + margin)
            if (low, high) != (stats.low, stats.high):
                next_stats = _compute_amount_stats(
                    amount_counts_df.filter(col("amt").between(low, high)), stats.mean
                )
        rows_removed = stats.rows - next_stats.rows
        fraud_removed = stats.fraud - next_stats.fraud
        iterations.append(
            (
                len(iterations) + 1,
                stats.rows,
                stats.mean,
                stats.stddev,
                rows_removed,
                fraud_removed,
            )
        )
        if not rows_removed:
            break
        stats = next_stats
    return create_local_df(
        transactions_df.sparkSession,
        iterations,
        "round int, rows_in bigint, amt_mean double, amt_stddev double, "
        "rows_removed bigint, fraud_removed bigint",
    )


def compute_amount_drift(
    history_df: DataFrame,
    deliveries_df: DataFrame,
    edges: Sequence[float] = DRIFT_EDGES,
) -> DataFrame:
    """Compute the population stability index (PSI) of amounts for each category in both inputs.

    As a rule of thumb, under 0.1 is stable and over 0.25 is significant drift. Add-one smoothing
    keeps an empty bucket from making the index infinite.
    """
    buckets = range(len(edges) + 1)
    bucket_col = bucket_index(col("amt"), edges).alias("band")

    def build_histogram(df: DataFrame, source: str) -> DataFrame:
        counts = array(*(count_if(col("band") == bucket) for bucket in buckets))
        grouped = df.select("category", bucket_col).groupBy("category")
        return grouped.agg(F.count("*").alias(f"{source}_rows"), counts.alias(source))

    def compute_psi_term(bucket: int) -> Column:
        expected, actual = (
            (col(source)[bucket] + 1) / (col(f"{source}_rows") + len(buckets))
            for source in ("history", "delivered")
        )
        return (actual - expected) * ln(actual / expected)

    joined_df = build_histogram(history_df, "history").join(
        build_histogram(deliveries_df, "delivered"), "category"
    )
    psi = sum(map(compute_psi_term, buckets), lit(0.0))
    return joined_df.select(
        "category", "history_rows", "delivered_rows", psi.alias("psi")
    )


class _AmountStats(NamedTuple):
    rows: int
    fraud: int
    low: float | None
    high: float | None
    mean: float | None
    stddev: float | None


def _compute_amount_stats(
    amount_counts_df: DataFrame, centre: float, refine: bool = True
) -> _AmountStats:
    """Compute summary stats from per-amount counts in one pass, using values shifted by `centre`."""
    count = col("transactions")
    offset = col("amt") - centre
    row_count, fraud_count, low, high, sum_offsets, sum_squares = amount_counts_df.agg(
        total(count),
        total(col("total_fraud")),
        F.min("amt"),
        F.max("amt"),
        F.sum(count * offset),
        F.sum(count * offset * offset),
    ).first()
    if low == high:
        return _AmountStats(
            row_count, fraud_count, low, high, low, 0.0 if row_count > 1 else None
        )
    mean = centre + sum_offsets / row_count
    sum_sq_deviations = sum_squares - sum_offsets * sum_offsets / row_count
    # A centre far from the mean causes catastrophic cancellation, so recompute around the mean.
    if refine and sum_sq_deviations < sum_squares / 1000:
        return _compute_amount_stats(amount_counts_df, mean, refine=False)
    stddev = (
        math.sqrt(max(sum_sq_deviations, 0) / (row_count - 1))
        if math.isfinite(sum_sq_deviations)
        else None
    )
    return _AmountStats(row_count, fraud_count, low, high, mean, stddev)
