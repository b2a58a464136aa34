"""Fraud metrics broken down by combinations of attributes."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_distinct,
    floor,
    grouping,
    lit,
    when,
)

from cardsift.config import PeriodMap
from cardsift.functions.clock import (
    age_in_years,
    hour_to_period,
    utc_date,
    utc_hour,
    utc_month,
)
from cardsift.functions.measures import fraud_count_aggs, fraud_rate, sum_aggs
from cardsift.functions.parsing import parse_date
from cardsift.layout import EVENT_TIME_COL
from cardsift.sources.workspace import checkpoint

UNKNOWN = "unknown"


def month_or_unknown() -> Column:
    return coalesce(utc_month(col(EVENT_TIME_COL)), lit(UNKNOWN)).alias("month")


def cube(transactions: DataFrame) -> DataFrame:
    """Compute metrics by category, state and month with all subtotals; a null dimension means 'all'.

    Rows are pre-aggregated per card to reduce the input to the cube's eightfold expansion.
    """
    per_card_df = transactions.groupBy(
        "category", "state", month_or_unknown(), "cc_num"
    ).agg(*fraud_count_aggs(), F.sum("amt").alias("total_amt"))
    return (
        per_card_df.cube("category", "state", "month")
        .agg(
            *sum_aggs("transactions", "total_fraud"),
            count_distinct("cc_num").alias("cards"),
            *sum_aggs("total_amt"),
        )
        .select("*", fraud_rate())
    )


def by_age_and_gender(transactions: DataFrame) -> DataFrame:
    """Aggregate fraud by gender and the cardholder's ten-year age band on the transaction date."""
    age = col("age")
    decade = floor(age / 10) * 10
    band = when(
        age >= 0, concat_ws("-", decade.cast("string"), (decade + 9).cast("string"))
    )
    return (
        transactions.withColumn("born", parse_date(col("dob")))
        .withColumn("age", age_in_years(col("born"), utc_date(col(EVENT_TIME_COL))))
        .groupBy(
            coalesce(band, lit(UNKNOWN)).alias("age_band"),
            coalesce("gender", lit(UNKNOWN)).alias("gender"),
        )
        .agg(*fraud_count_aggs())
        .select("*", fraud_rate())
    )


def pattern_attributes() -> dict[str, Column]:
    """Return the attributes that a fraud pattern can constrain, keyed by name."""
    amt = col("amt")
    return {
        "category": col("category"),
        "state": col("state"),
        "gender": col("gender"),
        "period": hour_to_period(utc_hour(col(EVENT_TIME_COL)), PeriodMap()),
        "amount_band": when(amt < 10, "low").when(amt >= 200, "high").otherwise("mid"),
    }


def fraud_patterns(
    transactions: DataFrame,
    max_attributes: int = 3,
    min_fraud: int = 3,
    min_fraud_pct: int = 1,
    min_lift: int = 2,
) -> DataFrame:
    """Find attribute value combinations with high fraud support and lift, as rule candidates.

    A pattern needs at least `min_fraud` fraud rows, `min_fraud_pct` percent of all fraud, and
    `min_lift` times the overall fraud rate. Unconstrained attributes are null.
    """
    attributes = pattern_attributes()
    names = list(attributes)
    group_cols = (expr.alias(name) for name, expr in attributes.items())
    counts_df = checkpoint(transactions.groupBy(*group_cols).agg(*fraud_count_aggs()))
    total_rows, total_fraud = counts_df.agg(
        *sum_aggs("transactions", "total_fraud")
    ).first()
    grouping_sets = [
        subset
        for size in range(max_attributes)
        for subset in combinations(names, size + 1)
    ]
    null_key_count = sum(
        ((grouping(name) == 0) & col(name).isNull()).cast("int") for name in names
    )
    patterns_df = counts_df.groupingSets(grouping_sets, *names).agg(
        *sum_aggs("transactions", "total_fraud"), null_key_count.alias("nulls_fixed")
    )
    # Rates are compared by cross-multiplying counts; use decimals, as products can exceed 64 bits.
    row_count, fraud_count = (
        col(name).cast("decimal(19,0)") for name in ("transactions", "total_fraud")
    )
    return patterns_df.filter(
        (col("nulls_fixed") == 0)
        & (fraud_count >= min_fraud)
        & (fraud_count * 100 >= total_fraud * min_fraud_pct)
        & (fraud_count * total_rows >= row_count * (total_fraud * min_lift))
    ).select(
        *names,
        "transactions",
        "total_fraud",
        (
            col("total_fraud") / col("transactions") * total_rows / max(total_fraud, 1)
        ).alias("lift"),
    )
