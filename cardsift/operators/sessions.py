"""Sessionization: split each key's events into sessions wherever inactivity exceeds a gap.

Time is divided into buckets as long as the gap. All of a key's rows in a bucket belong to the same
session, so they can be pre-aggregated. That bounds the rows per key by time span, not event volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, when

from cardsift.functions.clock import time_bucket_index, add_seconds

TIME_BUCKET = "cell"


def time_bucket(event_time: Column, gap_seconds: int) -> Column:
    return time_bucket_index(event_time, gap_seconds).alias(TIME_BUCKET)


def bucket_time_bounds(event_time: Column) -> list[Column]:
    """Return the `first_at` and `last_at` aggregates required for each time bucket."""
    return [F.min(event_time).alias("first_at"), F.max(event_time).alias("last_at")]


def with_session_start(
    buckets_df: DataFrame, key_cols: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Add `started_at`, the start time of the session that each time bucket belongs to."""
    window = Window.partitionBy(*key_cols).orderBy(TIME_BUCKET)
    continues_session = col("first_at") <= add_seconds(
        lag("last_at").over(window), gap_seconds
    )
    session_start = when(continues_session, None).otherwise(col("first_at"))
    return buckets_df.withColumn("started_at", session_start).withColumn(
        "started_at", F.max("started_at").over(window)
    )
