"""Backtest blocking cards on alerts, to compare fraud prevented with legitimate sales lost.

Whether an alert starts a block depends on the previous block, so each card's alerts are scanned
sequentially. They are first deduplicated to one per second and bucketed by hour. Even a heavily
skewed card then yields one short array per hour, and the scan's state is one timestamp per block
duration.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    lit,
    sequence,
    sort_array,
    when,
)

from cardsift.config import Rules
from cardsift.functions.clock import SECONDS_PER_DAY, SECONDS_PER_HOUR
from cardsift.functions.measures import is_fraud, sum_aggs, total
from cardsift.operators.screening import with_time_diff
from cardsift.operators.shapes import create_local_df
from cardsift.sources.workspace import materialize

DEFAULT_BLOCK_HOURS = (1, 24, 72)

_DECLINED_COLUMNS = (
    "fraud_declined",
    "other_declined",
    "fraud_amt_declined",
    "other_amt_declined",
)


def backtest_card_blocks(
    transactions: DataFrame,
    rules: Rules,
    block_hours: Sequence[int] = DEFAULT_BLOCK_HOURS,
) -> DataFrame:
    """Summarize blocks, blocked cards and declined purchases per block duration (in whole hours).

    A high amount or a rapid repeat raises an alert, which blocks the card from that second unless
    it is already blocked. Duplicate rows and rows with a null `unix_time` are dropped.
    """
    per_second_df = materialize(_aggregate_per_second(transactions, rules))
    blocks = materialize(
        _compute_block_starts(_find_alerts(per_second_df, rules), block_hours)
    )
    block_counts = blocks.groupBy("block_hours").agg(
        count("*").alias("blocks"), count_distinct("cc_num").alias("cards")
    )
    block_start = col("start")
    unix_time = col("unix_time")
    block_end = block_start + col("block_hours") * SECONDS_PER_HOUR
    block_days = blocks.withColumn(
        "day", explode(sequence(_epoch_day(block_start), _epoch_day(block_end - 1)))
    )
    # Force a sort-merge join: Spark estimates size from the pre-explode rows and would broadcast.
    declined_totals = (
        per_second_df.withColumn("day", _epoch_day(unix_time))
        .join(block_days.hint("merge"), ["cc_num", "day"])
        .filter((unix_time >= block_start) & (unix_time < block_end))
        .groupBy("block_hours")
        .agg(*sum_aggs(*_DECLINED_COLUMNS))
    )
    durations_df = create_local_df(
        transactions.sparkSession, zip(block_hours), "block_hours int"
    )
    metrics_df = block_counts.join(declined_totals, "block_hours", "left")
    return durations_df.join(metrics_df, "block_hours", "left").fillna(0)


def _aggregate_per_second(transactions: DataFrame, rules: Rules) -> DataFrame:
    amt = col("amt")
    is_fraud_purchase = (amt > 0) & is_fraud()
    is_other_purchase = (amt > 0) & ~is_fraud()
    aggs = (
        count_if(is_fraud_purchase),
        count_if(is_other_purchase),
        total(amt, is_fraud_purchase),
        total(amt, is_other_purchase),
    )
    return (
        transactions.dropna(subset=["unix_time"])
        .distinct()
        .groupBy("cc_num", col("unix_time").cast("bigint").alias("unix_time"))
        .agg(
            count("*").alias("rows"),
            (F.max(amt) > lit(rules.high_value_threshold)).alias("is_high"),
            *(agg.alias(name) for name, agg in zip(_DECLINED_COLUMNS, aggs)),
        )
    )


def _find_alerts(per_second_df: DataFrame, rules: Rules) -> DataFrame:
    time_diff_df = with_time_diff(
        per_second_df.select("cc_num", "unix_time", "rows", "is_high"), ties=()
    )
    gap_seconds = when(col("rows") > 1, 0).otherwise(col("time_diff"))
    return time_diff_df.filter(col("is_high") | (gap_seconds < lit(rules.fast_seconds)))


def _compute_block_starts(alerts: DataFrame, block_hours: Sequence[int]) -> DataFrame:
    """Return the `start` time of every block, per card and block duration."""

    def scan_alerts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_card, blocked_until = None, {}
        for batch in batches:
            block_starts = []
            for card, alert_times in zip(batch["cc_num"].to_pylist(), batch["times"]):
                if card != current_card:
                    current_card, blocked_until = card, {}
                alert_times = alert_times.values.to_numpy()
                for hours in block_hours:
                    index = bisect_left(
                        alert_times, blocked_until.get(hours, alert_times[0])
                    )
                    if index < len(alert_times):
                        block_starts.append((card, hours, int(alert_times[index])))
                        blocked_until[hours] = (
                            alert_times[index] + hours * SECONDS_PER_HOUR
                        )
            if block_starts:
                arrow_types = (pa.string(), pa.int32(), pa.int64())
                columns = list(map(pa.array, zip(*block_starts), arrow_types))
                yield pa.record_batch(columns, names=["cc_num", "block_hours", "start"])

    hourly_alerts = alerts.groupBy(
        "cc_num", _epoch_hour(col("unix_time")).alias("hour")
    ).agg(sort_array(collect_list("unix_time")).alias("times"))
    sorted_alerts = hourly_alerts.repartition("cc_num").sortWithinPartitions(
        "cc_num", "hour"
    )
    return sorted_alerts.mapInArrow(
        scan_alerts, "cc_num string, block_hours int, start bigint"
    )


def _epoch_hour(epoch_seconds: Column) -> Column:
    return floor(epoch_seconds / SECONDS_PER_HOUR)


def _epoch_day(epoch_seconds: Column) -> Column:
    return floor(epoch_seconds / SECONDS_PER_DAY)
