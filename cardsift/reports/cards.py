"""Card-level reports, with one row per card."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    count_distinct,
    lit,
    nullif,
    sort_array,
)

from cardsift.functions.clock import utc_date
from cardsift.functions.measures import fraud_count_aggs, sum_aggs
from cardsift.layout import EVENT_TIME_COL, UNKNOWN_CATEGORY, UNKNOWN_MERCHANT
from cardsift.operators.ranking import mode_with_count
from cardsift.operators.screening import known_state


def build_card_profiles(transactions: DataFrame) -> DataFrame:
    """Summarize each card's volume, fraud, amounts, activity, merchant count and top category."""
    category = nullif("category", lit(UNKNOWN_CATEGORY))
    spending_df = (
        transactions.groupBy("cc_num", "category")
        .agg(
            *fraud_count_aggs(),
            F.sum("amt").alias("total_amt"),
            F.max("amt").alias("max_amt"),
        )
        .groupBy("cc_num")
        .agg(
            *sum_aggs("transactions", "total_fraud"),
            (F.sum("total_amt") / F.sum("transactions")).alias("mean_amt"),
            F.max("max_amt").alias("max_amt"),
            mode_with_count(category, col("transactions"))["value"].alias(
                "top_category"
            ),
        )
    )
    activity_df = transactions.groupBy("cc_num").agg(
        F.min(EVENT_TIME_COL).alias("first_at"),
        F.max(EVENT_TIME_COL).alias("last_at"),
        count_distinct(utc_date(col(EVENT_TIME_COL))).alias("active_days"),
    )
    merchants_df = transactions.groupBy("cc_num").agg(
        count_distinct(nullif("merchant", lit(UNKNOWN_MERCHANT))).alias("merchants")
    )
    # All three inputs are already partitioned by cc_num, so these joins need no extra shuffle.
    joined_df = spending_df.join(activity_df, "cc_num").join(merchants_df, "cc_num")
    return joined_df.select(*joined_df.drop("top_category").columns, "top_category")


def multi_state_cards(transactions: DataFrame) -> DataFrame:
    """Return the cards that appear with more than one known state, and list those states."""
    states = collect_set(known_state())
    return (
        transactions.groupBy("cc_num", "state")
        .agg(*fraud_count_aggs())
        .groupBy("cc_num")
        .agg(
            count(known_state()).alias("state_count"),
            array_join(sort_array(states), ",").alias("states"),
            *sum_aggs("transactions", "total_fraud"),
        )
        .filter(col("state_count") > 1)
    )
