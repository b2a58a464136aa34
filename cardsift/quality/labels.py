"""Reliability metrics for the sources of fraud labels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, coalesce, col, count, count_if, lit

from cardsift.config import Schema
from cardsift.functions.clock import SECONDS_PER_DAY, seconds_between
from cardsift.functions.measures import classification_metric_aggs, is_fraud, percent
from cardsift.operators.conform import cast_to_schema
from cardsift.operators.joins import lookup_join
from cardsift.plans.corrections import (
    get_latest_label_updates,
    filter_valid_label_updates,
)
from cardsift.sources.workspace import checkpoint


def verdict_reliability(updates_df: DataFrame) -> DataFrame:
    """Compute the overturn rate and mean arrival latency of label updates per `origin`.

    An update is overturned if the latest update for its id has another label. Duplicates count once.
    """
    valid_df = filter_valid_label_updates(updates_df).drop("note").distinct()
    latest_df = checkpoint(
        get_latest_label_updates(updates_df).select("trans_num", "new_label")
    )
    latency_seconds = seconds_between(col("decided_at"), col("received_at"))
    return (
        lookup_join(valid_df, latest_df, ["trans_num"], "inner")
        .groupBy(_coalesce_unknown("origin"))
        .agg(
            count("*").alias("verdicts"),
            count_if(is_fraud()).alias("fraud_verdicts"),
            count_if(col("is_fraud") != col("new_label")).alias("overturned"),
            (avg(latency_seconds) / SECONDS_PER_DAY).alias("mean_transit_days"),
        )
        .withColumn("overturned_pct", percent("overturned", "verdicts"))
    )


def evaluate_provider_labels(
    transactions: DataFrame, reports_df: DataFrame, schema: Schema
) -> DataFrame:
    """Score an antifraud provider's labels against the stored labels, per `channel`.

    Only ids labelled on both sides are compared, once per channel. On each side, an id counts as
    fraud if any of its rows is labelled as fraud.
    """
    predicted_df = (
        cast_to_schema(reports_df, schema)
        .dropna(subset=["trans_num", "is_fraud"])
        .groupBy("trans_num", _coalesce_unknown("channel"))
        .agg(bool_or(is_fraud()).alias("alarm"))
    )
    actual_df = transactions.groupBy("trans_num").agg(
        F.max(is_fraud().cast("int")).alias("is_fraud")
    )
    return (
        predicted_df.join(actual_df, "trans_num")
        .groupBy("channel")
        .agg(
            count("*").alias("transactions"), *classification_metric_aggs(col("alarm"))
        )
    )


def _coalesce_unknown(col_name: str) -> Column:
    return coalesce(col_name, lit("unknown")).alias(col_name)
