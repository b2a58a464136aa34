"""Drop incomplete rows, fill missing values and derive time features."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, lit, nanvl, when

from cardsift.config import ConfigError, PeriodMap, Rules, Schema
from cardsift.functions.clock import hour_to_period, utc_hour, weekday_name
from cardsift.functions.parsing import column, empty_as_null
from cardsift.layout import INTERNAL_COLUMNS, EVENT_TIME_COL, UNKNOWN_CATEGORY
from cardsift.operators.conform import cast_to_schema
from cardsift.operators.outliers import mean_and_stddev

INCOMPLETE_COLUMN = "_incomplete"


def is_incomplete(df: DataFrame, critical_cols: Sequence[str]) -> Column:
    """Return whether a row has null or NaN in any critical column."""
    if missing_cols := [name for name in critical_cols if name not in df.columns]:
        raise ConfigError(f"the input lacks the critical columns {missing_cols}")
    float_cols = {name for name, dtype in df.dtypes if dtype in ("double", "float")}
    null_checks = (
        (
            nanvl(column(name), lit(None)) if name in float_cols else column(name)
        ).isNull()
        for name in critical_cols
    )
    return reduce(Column.__or__, null_checks, lit(False))


def drop_incomplete(df: DataFrame, critical_cols: Sequence[str]) -> DataFrame:
    return df.filter(~is_incomplete(df, critical_cols))


def fill_defaults(df: DataFrame, defaults: Mapping[str, Any]) -> DataFrame:
    """Replace null and NaN with each column's default, skipping columns missing from the input."""
    fill_values = {
        name: value for name, value in defaults.items() if name in df.columns
    }
    return df.fillna(fill_values) if fill_values else df


def drop_incomplete_and_fill(typed_df: DataFrame, rules: Rules) -> DataFrame:
    """Drop rows with null or NaN in a critical column, then fill defaults in the remaining rows."""
    return fill_defaults(drop_incomplete(typed_df, rules.critical), rules.defaults)


def mark_incomplete(typed_df: DataFrame, rules: Rules) -> DataFrame:
    """Like `complete_rows`, but mark rows instead of dropping them, so that they can be counted."""
    marked_df = typed_df.withColumn(
        INCOMPLETE_COLUMN, is_incomplete(typed_df, rules.critical)
    )
    return fill_defaults(marked_df, rules.defaults)


def row_count_aggregates() -> list[Column]:
    """Return the `rows_in` and `rows_dropped` aggregates for the output of `mark_incomplete`."""
    return [
        count("*").alias("rows_in"),
        count_if(INCOMPLETE_COLUMN).alias("rows_dropped"),
    ]


def stats_column_name(col_name: str) -> str:
    return f"{col_name}_spread"


def complete_row_stats(col_names: Iterable[str]) -> list[Column]:
    """Return mean and stddev aggregates for each column, excluding rows marked incomplete."""
    return [
        mean_and_stddev(when(~col(INCOMPLETE_COLUMN), column(name))).alias(
            stats_column_name(name)
        )
        for name in col_names
    ]


def add_time_features(df: DataFrame, periods: PeriodMap | None = None) -> DataFrame:
    """Add `hour_of_day`, `day_of_week` and `transaction_period`, keeping rows with a null time."""
    hour = utc_hour(col(EVENT_TIME_COL))
    return df.withColumns(
        {
            "hour_of_day": hour,
            "day_of_week": weekday_name(col(EVENT_TIME_COL)),
            "transaction_period": hour_to_period(hour, periods or PeriodMap()),
        }
    )


def prepare_for_publication(
    df: DataFrame, partition_keys: Sequence[str] = ()
) -> DataFrame:
    """Drop internal columns and fill missing values in `category` and string partition keys.

    Partition paths cannot distinguish null from an empty string, so both get the placeholder.
    """
    string_cols = {name for name, dtype in df.dtypes if dtype == "string"}
    filled_cols = {
        name: coalesce(empty_as_null(column(name)), lit(UNKNOWN_CATEGORY))
        for name in ("category", *partition_keys)
        if name in string_cols
    }
    return df.withColumns(filled_cols).drop(*INTERNAL_COLUMNS)


def prepare_usable_rows(raw_df: DataFrame, schema: Schema, rules: Rules) -> DataFrame:
    """Prepare raw rows for storage: cast, drop incomplete rows and fill defaults. Keeps outliers."""
    return prepare_for_publication(
        drop_incomplete_and_fill(cast_to_schema(raw_df, schema), rules)
    )
