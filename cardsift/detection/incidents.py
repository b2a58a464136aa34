"""Analysis of confirmed fraud: per-card fraud episodes and common points of purchase."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if

from cardsift.functions.clock import SECONDS_PER_DAY, SECONDS_PER_HOUR, seconds_between
from cardsift.functions.fingerprints import row_fingerprint
from cardsift.functions.measures import is_fraud, percent, total
from cardsift.layout import EVENT_TIME_COL, UNKNOWN_MERCHANT
from cardsift.operators.joins import lookup_join
from cardsift.operators.sessions import (
    TIME_BUCKET,
    time_bucket,
    bucket_time_bounds,
    with_session_start,
)
from cardsift.sources.workspace import checkpoint


def find_fraud_episodes(
    transactions: DataFrame, gap_seconds: int = 48 * SECONDS_PER_HOUR
) -> DataFrame:
    """Sessionize each card's fraud into episodes, splitting on gaps longer than `gap_seconds`.

    Non-fraud transactions within an episode are counted too. Duplicate rows count once; only the
    few rows that fall within an episode need to be deduplicated.
    """
    event_time = col(EVENT_TIME_COL)
    bucket_keys = ["cc_num", TIME_BUCKET]
    episode_keys = ["cc_num", "started_at"]
    bucketed_df = transactions.filter(event_time.isNotNull()).select(
        "cc_num",
        EVENT_TIME_COL,
        "amt",
        "is_fraud",
        time_bucket(event_time, gap_seconds),
        row_fingerprint(transactions),
    )
    fraud_buckets_df = (
        bucketed_df.filter(is_fraud())
        .groupBy(*bucket_keys)
        .agg(*bucket_time_bounds(event_time))
    )
    # Every time bucket that an episode overlaps contains fraud, so the bucket works as a join key.
    sessionized_df = with_session_start(fraud_buckets_df, ["cc_num"], gap_seconds)
    ended_at = F.max("last_at").over(Window.partitionBy(*episode_keys))
    episode_bounds_df = checkpoint(
        sessionized_df.select(*bucket_keys, "started_at", ended_at.alias("ended_at"))
    )
    return (
        lookup_join(bucketed_df, episode_bounds_df, bucket_keys, "inner")
        .filter(event_time.between(col("started_at"), col("ended_at")))
        .distinct()
        .groupBy(*episode_keys, "ended_at")
        .agg(
            count_if(is_fraud()).alias("fraud_rows"),
            total(col("amt"), where=is_fraud()).alias("fraud_amt"),
            count_if(~is_fraud()).alias("other_rows"),
        )
    )


def find_common_points_of_purchase(
    transactions: DataFrame, within_days: int = 30
) -> DataFrame:
    """Compute each merchant's share of cards first defrauded soon after a legitimate transaction.

    A share well above that of other merchants suggests that card details are compromised there.
    """
    timestamped_df = transactions.filter(col(EVENT_TIME_COL).isNotNull())
    first_fraud_df = (
        timestamped_df.filter(is_fraud())
        .groupBy("cc_num")
        .agg(F.min(EVENT_TIME_COL).alias("defrauded_at"))
    )
    legitimate_df = timestamped_df.filter(
        ~is_fraud() & (col("merchant") != UNKNOWN_MERCHANT)
    )
    seconds_to_fraud = seconds_between(col(EVENT_TIME_COL), col("defrauded_at"))
    return (
        lookup_join(
            legitimate_df.select("cc_num", "merchant", EVENT_TIME_COL),
            checkpoint(first_fraud_df),
            ["cc_num"],
        )
        .groupBy("merchant", "cc_num")
        .agg(
            bool_or(
                (seconds_to_fraud > 0)
                & (seconds_to_fraud <= within_days * SECONDS_PER_DAY)
            ).alias("is_victim")
        )
        .groupBy("merchant")
        .agg(count("*").alias("cards"), count_if("is_victim").alias("victims"))
        .withColumn("victim_pct", percent("victims", "cards"))
    )
