"""Fraud signals that compare each transaction with the previous one."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from cardsift.functions.clock import SECONDS_PER_HOUR, seconds_between
from cardsift.functions.geo import distance_km, is_known_position
from cardsift.layout import EVENT_TIME_COL, UNKNOWN_MERCHANT
from cardsift.operators.screening import with_time_diff
from cardsift.operators.timeline import PREVIOUS, SkewAwareWindow


def compute_transaction_gaps(transactions: DataFrame) -> DataFrame:
    """Return each distinct (card, id, `unix_time`) with the seconds since the card's previous one."""
    return with_time_diff(
        transactions.select("cc_num", "trans_num", "unix_time"), distinct=True
    )


def impossible_travel(
    transactions: DataFrame, min_km: float = 100, max_km_per_hour: float = 900
) -> DataFrame:
    """Find transactions whose distance from the card's previous one implies an impossible speed.

    The default `max_km_per_hour` is the speed of an airliner. Distances up to `min_km` are never
    flagged, since merchant coordinates are only approximate.
    """
    lat = col("merch_lat")
    long = col("merch_long")
    previous = col(PREVIOUS)
    order_cols = [EVENT_TIME_COL, "trans_num", "merch_lat", "merch_long"]
    has_time_and_location = col(EVENT_TIME_COL).isNotNull() & is_known_position(
        lat, long
    )
    located_df = transactions.filter(has_time_and_location).select(
        "cc_num", *order_cols
    )
    lagged_df = SkewAwareWindow(located_df, ["cc_num"], order_cols).with_previous(
        located_df, distinct=True
    )
    max_travel_km = col("gap_seconds") * (max_km_per_hour / SECONDS_PER_HOUR)
    return lagged_df.select(
        "cc_num",
        "trans_num",
        previous["trans_num"].alias("previous_trans_num"),
        EVENT_TIME_COL,
        seconds_between(previous[EVENT_TIME_COL], col(EVENT_TIME_COL)).alias(
            "gap_seconds"
        ),
        distance_km(previous["merch_lat"], previous["merch_long"], lat, long).alias(
            "distance_km"
        ),
    ).filter(col("distance_km") > greatest(max_travel_km, lit(min_km)))


def double_charges(transactions: DataFrame, within_seconds: int = 300) -> DataFrame:
    """Find payments that repeat a card, merchant and amount within `within_seconds` under a new id.

    Each id is deduplicated to its earliest timestamp, so a row stored twice is not a double charge.
    """
    charge_keys = ["cc_num", "merchant", "amt"]
    payments_df = transactions.dropna(subset=["trans_num", EVENT_TIME_COL]).filter(
        (col("amt") > 0) & (col("merchant") != UNKNOWN_MERCHANT)
    )
    deduplicated_df = payments_df.groupBy(*charge_keys, "trans_num").agg(
        F.min(EVENT_TIME_COL).alias(EVENT_TIME_COL)
    )
    return (
        SkewAwareWindow(payments_df, charge_keys, [EVENT_TIME_COL, "trans_num"])
        .with_previous(deduplicated_df)
        .select(
            *charge_keys,
            "trans_num",
            col(PREVIOUS)["trans_num"].alias("previous_trans_num"),
            EVENT_TIME_COL,
            seconds_between(col(PREVIOUS)[EVENT_TIME_COL], col(EVENT_TIME_COL)).alias(
                "gap_seconds"
            ),
        )
        .filter(col("gap_seconds") <= within_seconds)
    )
