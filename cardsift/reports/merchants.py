"""Fraud reports by merchant and by merchant group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    lit,
    struct,
    when,
)

from cardsift.functions.measures import fraud_count_aggs, fraud_rate, is_fraud, sum_aggs
from cardsift.functions.names import comparable_name
from cardsift.layout import UNKNOWN_MERCHANT
from cardsift.operators.ranking import top_per_group


def top_merchants(transactions: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` merchants by fraud count in each category, breaking ties by name."""
    merchant_stats_df = (
        transactions.filter(col("merchant") != UNKNOWN_MERCHANT)
        .groupBy("category", "merchant")
        .agg(
            *fraud_count_aggs(),
            count_distinct(when(is_fraud(), col("cc_num"))).alias("fraud_cards"),
        )
        .filter(col("total_fraud") > 0)
    )
    ranked_df = top_per_group(
        merchant_stats_df, ["category"], [desc("total_fraud"), "merchant"], top_n
    )
    return ranked_df.select(
        "category", "position", *merchant_stats_df.columns[1:], fraud_rate()
    )


def by_owner(transactions: DataFrame, registry: DataFrame) -> DataFrame:
    """Aggregate fraud by the registry's `merchant_group`, matching names regardless of case and spacing.

    Duplicate registry names resolve to the lowest `merchant_id`. Both inputs are unioned and
    aggregated by name, which avoids double counting and a skewed join on high-volume merchants.
    """
    counts_df = transactions.groupBy("merchant").agg(*fraud_count_aggs())
    registry_entries_df = registry.select(
        "merchant", struct("merchant_id", "merchant_group").alias("entry")
    )
    merchant_stats_df = (
        counts_df.unionByName(registry_entries_df, allowMissingColumns=True)
        .withColumn("merchant", comparable_name(col("merchant")))
        .groupBy("merchant")
        .agg(*sum_aggs("transactions", "total_fraud"), F.min("entry").alias("entry"))
        .filter(col("transactions") > 0)
    )
    merchant_group = when(col("entry").isNull(), "(unregistered)").otherwise(
        coalesce("entry.merchant_group", lit("(none)"))
    )
    return (
        merchant_stats_df.groupBy(merchant_group.alias("merchant_group"))
        .agg(count("*").alias("merchants"), *sum_aggs("transactions", "total_fraud"))
        .select("*", fraud_rate())
    )
