"""Data quality reports on deliveries: file structure, duplicates, dropped rows and latency."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    dayofweek,
    lit,
    percentile,
    size,
    sort_array,
    struct,
    when,
)

from cardsift.config import Rules, Schema
from cardsift.functions.clock import utc_date
from cardsift.functions.measures import percent, sum_aggs, total
from cardsift.functions.parsing import column, parse_date
from cardsift.layout import INGESTION_COLUMNS, EXPORT_FIELDS
from cardsift.operators import cleaning, outliers
from cardsift.operators.conform import cast_to_schema, nullify_empty_strings
from cardsift.operators.shapes import create_local_df, fill_missing_days
from cardsift.sources import landing
from cardsift.sources.workspace import materialize


def audit_files(
    lines_df: DataFrame, expected_columns: Sequence[str] = EXPORT_FIELDS
) -> DataFrame:
    """Report whether each landing file is a delivery and how it differs from the expected layout.

    Lines are pre-aggregated by field count, so a file of any length is reduced to a few rows
    before it is compared with its header.
    """
    is_accepted = landing.is_delivery_file(col("file_name"))
    line = when(is_accepted, col("line"))
    counts_df = lines_df.groupBy(
        "file_name", size(landing.split_line(line)).alias("fields")
    ).agg(
        count_if(~landing.is_blank(line)).alias("lines"),
        F.min(struct("line_no", line.alias("line"))).alias("first"),
    )
    header = F.min("first").over(Window.partitionBy("file_name"))["line"]
    counts_df = counts_df.withColumn("header", header)
    actual = landing.parse_header(col("header"))
    expected = lit(list(expected_columns))
    metrics = {
        "data_lines": total(col("lines"))
        - (~landing.is_blank(col("header"))).cast("int"),
        "short_lines": total(col("lines"), where=col("fields") < size(actual)),
        "long_lines": total(col("lines"), where=col("fields") > size(actual)),
        "missing_columns": array_join(sort_array(array_except(expected, actual)), ","),
        "unknown_columns": array_join(sort_array(array_except(actual, expected)), ","),
    }
    return (
        counts_df.groupBy("file_name", "header")
        .agg(
            is_accepted.alias("accepted"),
            *(
                when(is_accepted, metric).alias(name)
                for name, metric in metrics.items()
            ),
        )
        .drop("header")
    )


def cleaning_audit(delivered: DataFrame, rules: Rules, schema: Schema) -> DataFrame:
    """Return one row with the row counts per cleaning outcome and the amount filter statistics."""
    flagged_df = cleaning.mark_incomplete(cast_to_schema(delivered, schema), rules)
    stats = outliers.stats_to_literal(
        flagged_df.agg(*cleaning.complete_row_stats(["amt"])).first()[0]
    )
    threshold = lit(rules.outlier_thresholds.get("amt")).cast("double")
    is_complete = ~col(cleaning.INCOMPLETE_COLUMN)
    is_outlier = outliers.is_outlier(col("amt"), stats, threshold)
    lower, upper = outliers.bounds(stats, threshold)
    return flagged_df.agg(
        *cleaning.row_count_aggregates(),
        count_if(is_complete & is_outlier).alias("rows_trimmed"),
        count_if(is_complete & ~is_outlier).alias("rows_out"),
        stats["mean"].alias("amt_mean"),
        stats["stddev"].alias("amt_stddev"),
        lower.alias("lower_bound"),
        upper.alias("upper_bound"),
    )


def duplicate_keys(
    delivered: DataFrame, key_cols: Sequence[str] = ("trans_num",)
) -> DataFrame:
    """Return the duplicated keys with their row, distinct version and source file counts.

    One version means the rows are exact duplicates; more mean the source sent conflicting records.
    """
    df = nullify_empty_strings(delivered).dropna(subset=list(key_cols))
    # Duplicate keys are rare, so find them first and compare only their rows field by field.
    duplicates_df = materialize(
        df.groupBy(*key_cols).agg(count("*").alias("copies")).filter("copies > 1")
    )
    return (
        df.join(duplicates_df, list(key_cols))
        .groupBy(*key_cols, "copies")
        .agg(
            count_distinct(struct(*map(column, _fields(delivered)))).alias("versions"),
            count_distinct("source_file").alias("files"),
        )
    )


def drop_exact_copies(delivered: DataFrame) -> DataFrame:
    """Deduplicate on the raw text of all data fields, adding the first arrival and copy count."""
    return (
        nullify_empty_strings(delivered)
        .groupBy(*_fields(delivered))
        .agg(
            F.min("delivered_at").alias("first_delivered_at"),
            count("*").alias("copies"),
        )
    )


def compute_arrival_delays(delivered: DataFrame) -> DataFrame:
    """Count rows by days from transaction date to delivery, with a cumulative percentage."""
    days_late = datediff(utc_date(col("delivered_at")), parse_date(col("trans_date")))
    delays_df = (
        delivered.select(days_late.alias("days_late"), "source_file")
        .groupBy("days_late")
        .agg(
            count("*").alias("transactions"),
            count_distinct("source_file").alias("files"),
        )
        .filter(col("days_late").isNotNull())
    )
    # Unpartitioned windows are safe here: there is only one row per distinct delay.
    running_total = F.sum("transactions").over(Window.orderBy("days_late"))
    grand_total = F.sum("transactions").over(Window.partitionBy())
    return delays_df.withColumn("cumulative_pct", percent(running_total, grand_total))


def check_daily_volume(
    delivered: DataFrame, until: date | None = None, weeks: int = 4, factor: float = 1.5
) -> DataFrame:
    """Count files and rows per delivery date and flag volume anomalies.

    The baseline is the median row count for the same weekday over the previous `weeks` weeks. A day
    with no rows is 'missing' unless its baseline is zero; one that deviates by more than `factor`
    is 'short' (too low) or 'swollen' (too high). Other days in the first week have no baseline and
    are 'unknown'. The date range ends at `until` if given, otherwise at the last delivery.
    """
    daily_df = delivered.groupBy(utc_date(col("delivered_at")).alias("day")).agg(
        count_distinct("source_file").alias("files"), count("*").alias("rows_in")
    )
    if until:
        end_date_df = create_local_df(
            delivered.sparkSession, [(until, 0, 0)], daily_df.schema.toDDL()
        )
        padded_df = daily_df.filter(col("day") <= until).union(end_date_df)
        daily_df = padded_df.groupBy("day").agg(*sum_aggs("files", "rows_in"))
    baseline_window = (
        Window.partitionBy(dayofweek("day")).orderBy("day").rowsBetween(-weeks, -1)
    )
    rows_in = col("rows_in")
    baseline = col("usual_rows")
    status = (
        when((rows_in == 0) & ~baseline.eqNullSafe(0), "missing")
        .when(baseline.isNull(), "unknown")
        .when(rows_in * factor < baseline, "short")
        .when(rows_in > baseline * factor, "swollen")
        .otherwise("usual")
    )
    return (
        fill_missing_days(daily_df)
        .withColumn("usual_rows", percentile(rows_in, 0.5).over(baseline_window))
        .withColumn("verdict", status)
    )


def _fields(delivered: DataFrame) -> list[str]:
    return [name for name in delivered.columns if name not in INGESTION_COLUMNS]
