"""Transaction features for the models, discretized into a few buckets with readable labels.

Bucketing lets a model be trained from counts: any number of transactions aggregates to a bounded
number of feature combinations. Missing values get their own bucket. No feature uses the target.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, get, lit, struct

from cardsift.functions.clock import next_microsecond, seconds_between, utc_hour
from cardsift.functions.geo import distance_from_home_km
from cardsift.functions.measures import bucket_index
from cardsift.layout import EVENT_TIME_COL
from cardsift.operators import skew
from cardsift.operators.timeline import MAX, SkewAwareWindow

UNKNOWN = "unknown"

_AMOUNT_EDGES = (0, 1, 3, 6, 12, 25, 50, 100, 200, 400, 800, 1600, 3200)
_HOUR_EDGES = (3, 6, 9, 12, 15, 18, 21)
_KM_EDGES = (3, 10, 25, 60, 150, 500, 1500)
_PAUSE_MINUTE_EDGES = (1, 10, 60, 3 * 60, 12 * 60, 48 * 60)


def with_row_features(
    transactions_df: DataFrame, keep_cols: Sequence[str]
) -> DataFrame:
    """Return `keep_cols` and a `features` struct of amount, hour, distance and category.

    These features are stateless, so a stream can be scored on them in any order.
    """
    enriched_df = transactions_df.withColumns(
        {"hour": utc_hour(col(EVENT_TIME_COL)), "km": distance_from_home_km()}
    )
    return enriched_df.select(
        *keep_cols, struct(*_row_feature_buckets()).alias("features")
    )


def with_all_features(
    transactions_df: DataFrame, keep_cols: Sequence[str]
) -> DataFrame:
    """Like `with_row_features`, plus `pause`: the time since the card's previous transaction.

    The previous transaction must be strictly earlier, so that duplicate rows get the same value.
    """
    event_time = col(EVENT_TIME_COL)
    base_df = transactions_df.select(
        *dict.fromkeys([*keep_cols, "cc_num", EVENT_TIME_COL, "amt", "category"]),
        distance_from_home_km().alias("km"),
        skew.origin(),
    )
    card_events_df = transactions_df.filter(event_time.isNotNull()).select(
        "cc_num",
        next_microsecond(event_time).alias(EVENT_TIME_COL),
        event_time.alias("used_at"),
    )
    joined_df = SkewAwareWindow(
        base_df, ["cc_num"], [EVENT_TIME_COL, skew.ORIGIN]
    ).as_of(base_df, card_events_df, {"used_at": MAX})
    pause_bucket = _bucket_label(col("minutes"), _PAUSE_MINUTE_EDGES, " min").alias(
        "pause"
    )
    derived_cols = {
        "hour": utc_hour(event_time),
        "minutes": seconds_between(col("used_at"), event_time) / 60,
    }
    features = struct(*_row_feature_buckets(), pause_bucket).alias("features")
    return joined_df.withColumns(derived_cols).select(*keep_cols, features)


def _row_feature_buckets() -> list[Column]:
    return [
        _bucket_label(col("amt"), _AMOUNT_EDGES).alias("amount"),
        _bucket_label(col("hour"), _HOUR_EDGES, " h").alias("hour"),
        _bucket_label(col("km"), _KM_EDGES, " km").alias("distance"),
        coalesce("category", lit(UNKNOWN)).alias("category"),
    ]


def _bucket_label(value: Column, edges: Sequence[int], unit: str = "") -> Column:
    inner_labels = (f"{low} to {high}{unit}" for low, high in pairwise(edges))
    labels = [f"under {edges[0]}{unit}", *inner_labels, f"from {edges[-1]}{unit}"]
    return coalesce(get(lit(labels), bucket_index(value, edges)), lit(UNKNOWN))
