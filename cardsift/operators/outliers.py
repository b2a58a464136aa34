"""Z-score outlier detection and filtering."""

import sys
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    greatest,
    least,
    lit,
    stddev_samp,
    struct,
    when,
)

from cardsift.functions.parsing import column, is_finite


def mean_and_stddev(value: Column) -> Column:
    """Aggregate finite values to a struct of `mean` and sample `stddev`, null if undefined."""
    finite_value = when(is_finite(value), value.cast("double"))
    stddev = stddev_samp(finite_value)
    # Rounding error from merging partial aggregates can give identical values a tiny nonzero stddev.
    all_equal = stddev.isNotNull() & (F.min(finite_value) == F.max(finite_value))
    return struct(
        avg(finite_value).alias("mean"),
        when(all_equal, 0.0).when(is_finite(stddev), stddev).alias("stddev"),
    )


def stats_to_literal(stats: Row) -> Column:
    """Convert collected statistics to a struct literal, so all later steps use the same bounds."""
    items = stats.asDict().items()
    return struct(*(lit(value).cast("double").alias(name) for name, value in items))


def compute_column_stats(df: DataFrame, col_name: str) -> Column:
    """Eagerly compute a column's mean and stddev, and return them as a struct literal."""
    return stats_to_literal(df.agg(mean_and_stddev(column(col_name))).first()[0])


def bounds(stats: Column, threshold: float | Column) -> tuple[Column, Column]:
    margin = stats["stddev"] * threshold
    return stats["mean"] - margin, stats["mean"] + margin


def is_outlier(value: Column, stats: Column, threshold: float | Column) -> Column:
    """Return whether a value is strictly out of bounds; false if the stddev is zero or undefined."""
    out_of_bounds = (stats["stddev"] > 0) & ~value.between(*bounds(stats, threshold))
    return coalesce(out_of_bounds, lit(False))


def is_inlier(value: Column, stats: Column, threshold: float | Column) -> Column:
    """Return whether a value is finite and not an outlier. The filter keeps these values."""
    # One range check covers both conditions: Spark re-parses the raw string per reference in a filter.
    lower, upper = (
        when(stats["stddev"] > 0, bound) for bound in bounds(stats, threshold)
    )
    max_double = lit(sys.float_info.max)
    in_bounds = value.between(greatest(lower, -max_double), least(upper, max_double))
    return coalesce(in_bounds, lit(False))


def within_bounds(
    column_stats: Mapping[str, Column], thresholds: Mapping[str, float]
) -> Column:
    """Return whether a row is an inlier in every column listed in `thresholds`."""
    conditions = (
        is_inlier(column(name), column_stats[name], threshold)
        for name, threshold in thresholds.items()
    )
    return reduce(Column.__and__, conditions, lit(True))


def drop_outliers(df: DataFrame, col_name: str, threshold: float) -> DataFrame:
    """Keep rows within `threshold` standard deviations of the column's mean, inclusive."""
    return df.filter(
        is_inlier(column(col_name), compute_column_stats(df, col_name), threshold)
    )
