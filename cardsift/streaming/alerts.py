"""Streaming alerts on the transaction history. Each job returns its output on termination."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, floor, sequence, window

from cardsift.functions.clock import SECONDS_PER_DAY, time_bucket_index, seconds_between
from cardsift.functions.measures import fraud_count_aggs, sum_aggs
from cardsift.layout import EVENT_TIME_COL, UNKNOWN_MERCHANT
from cardsift.operators.joins import lookup_join
from cardsift.operators.screening import with_time_diff
from cardsift.operators.sessions import (
    TIME_BUCKET,
    time_bucket,
    bucket_time_bounds,
    with_session_start,
)
from cardsift.sources.parted import PartitionedTable, collect_partition_values
from cardsift.sources.workspace import (
    checkpoint,
    materialize,
    release_materialized,
    tidying,
)
from cardsift.streaming.job import StreamJob

# Width of each partition in the time-partitioned state tables.
PARTITION_SECONDS = 7 * SECONDS_PER_DAY

_TRANSACTION_COLUMNS = ["cc_num", "trans_num", "unix_time"]
_OVERTURNED_LABEL_COLUMNS = [
    "update_id",
    "trans_num",
    "cc_num",
    "amt",
    "previous_is_fraud",
    "is_fraud",
    "decided_at",
]


def detect_rapid_repeats(
    job: StreamJob, transactions: DataFrame, seconds: float
) -> DataFrame:
    """Append one alert for each transaction less than `seconds` after the card's previous one.

    A late row can trigger an alert for a transaction that arrived long before, so all transactions
    are persisted in a state table. Each batch is compared only with stored rows in the same or
    adjacent time buckets. Alerts never need retracting, because new rows can only shorten gaps.
    """
    seen_table, alerts_table = (
        PartitionedTable(job.spark, job.path(name)) for name in ("seen", "alerts")
    )
    unix_time = col("unix_time")
    partition_expr = _time_bucket(unix_time, PARTITION_SECONDS)
    bucket = _time_bucket(unix_time, seconds)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        deduped_df = materialize(batch_df.distinct())
        _append_idempotent(seen_table, batch_id, lambda: deduped_df, partition_expr)
        nearby_buckets = explode(array(bucket - 1, bucket, bucket + 1)).alias(
            TIME_BUCKET
        )
        affected_buckets_df = checkpoint(
            deduped_df.select("cc_num", nearby_buckets).distinct()
        )
        first_partition, last_partition = (
            _time_bucket((col(TIME_BUCKET) + offset) * seconds, PARTITION_SECONDS)
            for offset in (0, 1)
        )
        partitions = collect_partition_values(
            affected_buckets_df.select(
                explode(sequence(first_partition, last_partition))
            ),
            col("col"),
        )

        def find_new_alerts() -> DataFrame:
            seen_df = seen_table.read(partitions).withColumn(TIME_BUCKET, bucket)
            candidates_df = lookup_join(
                seen_df, affected_buckets_df, ["cc_num", TIME_BUCKET], "left_semi"
            ).select(_TRANSACTION_COLUMNS)
            gaps_df = with_time_diff(checkpoint(candidates_df), distinct=True)
            repeats_df = gaps_df.filter(col("time_diff") < seconds).select(
                _TRANSACTION_COLUMNS
            )
            return (
                repeats_df.subtract(alerts_table.read(partitions))
                if alerts_table.exists
                else repeats_df
            )

        _append_idempotent(alerts_table, batch_id, find_new_alerts, partition_expr)
        release_materialized(deduped_df)

    valid_df = transactions.select(_TRANSACTION_COLUMNS).dropna()
    job.for_each_batch("alerts", valid_df, process_batch)
    job.wait()
    return alerts_table.read() if alerts_table.exists else job.nothing(valid_df)


def detect_card_bursts(
    job: StreamJob, transactions: DataFrame, gap_seconds: int = 300, min_rows: int = 3
) -> DataFrame:
    """Find card sessions of at least `min_rows` transactions with gaps of at most `gap_seconds`.

    Each batch appends one partial aggregate per card and time bucket to a table, and buckets are
    sessionized on read. This keeps the query stateless, avoids retractions when a late row merges
    two sessions, and spreads a hot card across all tasks.
    """
    event_time = col(EVENT_TIME_COL)
    buckets_table = PartitionedTable(job.spark, job.path("cells"))
    max_amount = F.max("max_amt").alias("max_amt")

    def aggregate_by_bucket(df: DataFrame) -> DataFrame:
        grouped = df.groupBy("cc_num", time_bucket(event_time, gap_seconds))
        return grouped.agg(
            *bucket_time_bounds(event_time),
            *fraud_count_aggs(),
            F.max("amt").alias("max_amt"),
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        partition_expr = time_bucket_index(col("last_at"), PARTITION_SECONDS)
        _append_idempotent(
            buckets_table,
            batch_id,
            lambda: aggregate_by_bucket(batch_df),
            partition_expr,
        )

    valid_df = transactions.filter(event_time.isNotNull())
    job.for_each_batch("cells", valid_df, process_batch)
    job.wait()
    partial_aggs_df = (
        buckets_table.read()
        if buckets_table.exists
        else aggregate_by_bucket(job.nothing(valid_df))
    )
    buckets_df = partial_aggs_df.groupBy("cc_num", TIME_BUCKET).agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        *sum_aggs("transactions", "total_fraud"),
        max_amount,
    )
    return (
        with_session_start(buckets_df, ["cc_num"], gap_seconds)
        .groupBy("cc_num", "started_at")
        .agg(
            F.max("last_at").alias("ended_at"),
            *sum_aggs("transactions", "total_fraud"),
            max_amount,
        )
        .filter(col("transactions") >= min_rows)
    )


def detect_merchant_spikes(
    job: StreamJob,
    transactions: DataFrame,
    min_fraud: int = 3,
    length: str = "24 hours",
    slide: str = "6 hours",
) -> DataFrame:
    """Upsert the sliding windows in which a merchant has at least `min_fraud` fraud transactions."""
    spikes_df = (
        transactions.filter(
            col(EVENT_TIME_COL).isNotNull() & (col("merchant") != UNKNOWN_MERCHANT)
        )
        .groupBy("merchant", window(EVENT_TIME_COL, length, slide))
        .agg(*fraud_count_aggs())
        .filter(col("total_fraud") >= min_fraud)
        .withColumn("window_start", col("window.start"))
        .select("merchant", "window_start", "transactions", "total_fraud")
    )
    read_spikes = job.upsert("spikes", spikes_df, ["merchant", "window_start"])
    job.wait()
    return read_spikes()


def detect_overturned_labels(
    job: StreamJob, transactions: DataFrame, updates: DataFrame, within_days: int = 30
) -> DataFrame:
    """Append one alert for each update that contradicts a transaction's label within `within_days`.

    Either side of the join may arrive first, with any delay, so both are persisted in tables
    partitioned by event week. Each batch reads only the partitions that can contain a match, so its
    cost does not grow with the length of the history, and the query stays stateless.
    """
    txns_table, updates_table, matches_table = (
        PartitionedTable(job.spark, job.path(name))
        for name in ("sales", "verdicts", "label_matches")
    )
    txns_df = transactions.dropna(subset=["trans_num", EVENT_TIME_COL]).select(
        "trans_num",
        "cc_num",
        "amt",
        col("is_fraud").alias("previous_is_fraud"),
        EVENT_TIME_COL,
    )
    updates_df = updates.select(
        "update_id", "trans_num", "is_fraud", "decided_at"
    ).dropna()
    is_update = col("update_id").isNotNull()
    is_within_window = seconds_between(col(EVENT_TIME_COL), col("decided_at")).between(
        0, within_days * SECONDS_PER_DAY
    )
    is_overturned = is_within_window & (col("is_fraud") != col("previous_is_fraud"))
    txn_week = time_bucket_index(col(EVENT_TIME_COL), PARTITION_SECONDS)
    update_week = time_bucket_index(col("decided_at"), PARTITION_SECONDS)
    max_week_offset = math.ceil(within_days * SECONDS_PER_DAY / PARTITION_SECONDS)

    def find_new_matches(
        new_txns_df: DataFrame, new_updates_df: DataFrame
    ) -> DataFrame:
        txn_partitions = _get_neighbouring_partitions(
            new_updates_df, update_week, range(-max_week_offset, 1)
        )
        update_partitions = _get_neighbouring_partitions(
            new_txns_df, txn_week, range(max_week_offset + 1)
        )
        joined_df = new_txns_df.join(new_updates_df, "trans_num")
        if txns_table.exists:
            joined_df = joined_df.unionByName(
                txns_table.read(txn_partitions).join(new_updates_df, "trans_num")
            )
        if updates_table.exists:
            joined_df = joined_df.unionByName(
                new_txns_df.join(updates_table.read(update_partitions), "trans_num")
            )
        overturned_df = joined_df.filter(is_overturned).select(
            _OVERTURNED_LABEL_COLUMNS
        )
        if not matches_table.exists:
            return overturned_df.distinct()
        return overturned_df.subtract(
            matches_table.read(
                update_partitions.union(
                    collect_partition_values(new_updates_df, update_week)
                )
            )
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with tidying():
            deduped_df = materialize(batch_df.distinct())
            new_txns_df = deduped_df.filter(~is_update).select(txns_df.columns)
            new_updates_df = deduped_df.filter(is_update).select(updates_df.columns)
            # Persist the batch last, so that its rows are joined with each other only once.
            _append_idempotent(
                matches_table,
                batch_id,
                lambda: find_new_matches(new_txns_df, new_updates_df),
                update_week,
            )
            _append_idempotent(txns_table, batch_id, lambda: new_txns_df, txn_week)
            _append_idempotent(
                updates_table, batch_id, lambda: new_updates_df, update_week
            )

    combined_df = txns_df.unionByName(updates_df, allowMissingColumns=True)
    job.for_each_batch("label_matches", combined_df, process_batch)
    job.wait()
    return (
        matches_table.read()
        if matches_table.exists
        else job.nothing(combined_df.select(_OVERTURNED_LABEL_COLUMNS))
    )


def _append_idempotent(
    table: PartitionedTable,
    batch_id: int,
    build_df: Callable[[], DataFrame],
    partition_expr: Column,
) -> None:
    """Append a micro-batch unless it was already committed before a restart."""
    if table.notes.get("batch", -1) < batch_id:
        table.append(build_df(), partition_expr, batch=batch_id)


def _get_neighbouring_partitions(
    df: DataFrame, partition_expr: Column, offsets: range
) -> set[str]:
    """Return the numeric partition values of `df`, shifted by each of `offsets`."""
    return {
        str(int(partition) + offset)
        for partition in collect_partition_values(df, partition_expr)
        for offset in offsets
    }


def _time_bucket(seconds: Column, bucket_seconds: float) -> Column:
    return floor(seconds / bucket_seconds)
