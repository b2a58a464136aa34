"""Shared fraud metric definitions that keep all reports consistent."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    count_if,
    lit,
    try_divide,
    when,
)


def is_fraud() -> Column:
    """Check whether the fraud label is 1. Rows with other labels still count as transactions."""
    return col("is_fraud") == 1


def fraud_count_aggs() -> list[Column]:
    """Return the `transactions` and `total_fraud` aggregate expressions."""
    return [count("*").alias("transactions"), count_if(is_fraud()).alias("total_fraud")]


def sum_aggs(*col_names: str) -> list[Column]:
    """Return aggregates that sum partial counts, keeping the original column names."""
    return [total(col(name)).alias(name) for name in col_names]


def total(value: Column, where: Column | None = None) -> Column:
    """Sum `value`, optionally filtered by `where`, returning 0 instead of null for empty input."""
    return coalesce(F.sum(value if where is None else when(where, value)), lit(0))


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return a percentage on a 0 to 100 scale, or null if the denominator is zero."""
    return try_divide(numerator, denominator) * 100


def fraud_rate() -> Column:
    """Compute `fraud_rate_pct` from the columns produced by `fraud_count_aggs`."""
    return percent("total_fraud", "transactions").alias("fraud_rate_pct")


def classification_metric_aggs(prediction: Column) -> list[Column]:
    """Return aggregates for true positives, false positives and negatives, precision and recall."""
    true_positives = count_if(prediction & is_fraud())
    return [
        true_positives.alias("true_positives"),
        count_if(prediction & ~is_fraud()).alias("false_positives"),
        count_if(~prediction & is_fraud()).alias("false_negatives"),
        try_divide(true_positives, count_if(prediction)).alias("precision"),
        try_divide(true_positives, count_if(is_fraud())).alias("recall"),
    ]


def two_places(number: Column) -> Column:
    """Round to two decimals, half-even on the exact binary value, as Python formats a float.

    Spark's rounding functions use the shortest decimal representation instead, and round 2.675
    to 2.68.
    """
    return call_function("format_number", number, lit("0.00")).try_cast("double")


def cents(amount: Column) -> Column:
    """Convert an amount to integer cents, rounding half away from zero, so that sums are exact."""
    return F.round(amount * 100).cast("bigint")


def bucket_index(value: Column, edges: Sequence[float]) -> Column:
    """Count the ascending `edges` that are at or below `value`; null if `value` is null."""
    bucket = when(value.isNull(), None)
    for i, edge in enumerate(edges):
        bucket = bucket.when(value < edge, i)
    return bucket.otherwise(len(edges))
