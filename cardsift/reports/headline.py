"""The three headline reports. Each needs one scan of a few columns and one aggregation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, count_if, desc, lit, when

from cardsift.config import PeriodMap
from cardsift.functions.clock import hour_to_period, utc_hour
from cardsift.functions.measures import (
    fraud_count_aggs,
    fraud_rate,
    is_fraud,
    percent,
    two_places,
)
from cardsift.layout import EVENT_TIME_COL


def summary(transactions: DataFrame) -> DataFrame:
    """Return one row with the fraud rate and the count and mean amount, overall and for fraud.

    Rates and means are rounded to two decimal places, and are null if the denominator is zero.
    """
    total_count = count("*")
    fraud_count = count_if(is_fraud())
    return transactions.agg(
        total_count.alias("total_transactions"),
        fraud_count.alias("total_fraud"),
        two_places(percent(fraud_count, total_count)).alias("fraud_rate_pct"),
        two_places(avg("amt")).alias("avg_transaction_value"),
        two_places(avg(when(is_fraud(), col("amt")))).alias("avg_fraud_value"),
    )


def by_category(transactions: DataFrame) -> DataFrame:
    """Return the fraud count and rate per category, ordered by descending fraud count."""
    return _order_by_fraud_desc(
        fraud_stats_by_group(transactions, col("category"), "category")
    )


def by_period(transactions: DataFrame) -> DataFrame:
    """Return the fraud count and rate per period of the day, ordered by descending fraud count."""
    return _order_by_fraud_desc(
        fraud_stats_by_group(transactions, _resolve_period(transactions), "period")
    )


def by_custom_period(transactions: DataFrame, period_map: PeriodMap) -> DataFrame:
    """Return fraud statistics per period, using `period_map` instead of the stored periods."""
    return fraud_stats_by_group(
        transactions,
        hour_to_period(utc_hour(col(EVENT_TIME_COL)), period_map),
        "period",
    )


def build_all_reports(transactions: DataFrame) -> DataFrame:
    """Union the three reports into one DataFrame, keyed by `report` and `group_key`."""
    reports_df = summary(transactions).select(
        lit("summary").alias("report"), lit("all").alias("group_key"), "*"
    )
    for report_name, group_col in ("category", col("category")), (
        "period",
        _resolve_period(transactions),
    ):
        stats_df = fraud_stats_by_group(
            transactions, group_col, "group_key"
        ).withColumn("report", lit(report_name))
        stats_df = stats_df.withColumnRenamed("transactions", "total_transactions")
        reports_df = reports_df.unionByName(stats_df, allowMissingColumns=True)
    return reports_df


def fraud_stats_by_group(
    transactions: DataFrame, group_col: Column, group_alias: str
) -> DataFrame:
    """Return the transaction count, fraud count and fraud rate per non-null `group_col` value.

    The group key is cast to string, and the rate is rounded to two decimal places.
    """
    return (
        transactions.filter(group_col.isNotNull())
        .groupBy(group_col.cast("string").alias(group_alias))
        .agg(*fraud_count_aggs())
        .withColumn("fraud_rate_pct", two_places(fraud_rate()))
    )


def _resolve_period(transactions: DataFrame) -> Column:
    """Return the period column stored by curation, or derive it from the default period map."""
    if "transaction_period" in transactions.columns:
        return col("transaction_period")
    return hour_to_period(utc_hour(col(EVENT_TIME_COL)), PeriodMap())


def _order_by_fraud_desc(stats_df: DataFrame) -> DataFrame:
    return stats_df.drop("transactions").orderBy(
        desc("total_fraud"), stats_df.columns[0]
    )
