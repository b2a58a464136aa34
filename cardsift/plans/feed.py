"""Daily change data capture (CDC) feed of inserted and updated transactions for downstream systems.

The state for each ID is its highest-ranked row and its latest label update. Both are max
aggregates, so replaying an event is idempotent, and a label update that arrives early stays in the
state until its transaction exists.

A run writes the new state first, then appends to the feed and records the matching state version.
That append is the commit point: a run that finds newer, uncommitted state rolls it back.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    greatest,
    lag,
    lead,
    lit,
    struct,
    when,
)

from cardsift.config import Rules, Schema
from cardsift.functions.clock import utc_date
from cardsift.operators.cleaning import prepare_usable_rows
from cardsift.plans.corrections import filter_valid_label_updates
from cardsift.sources import storage
from cardsift.sources.datasets import VersionedDataset
from cardsift.sources.layered import LayeredTable
from cardsift.sources.workspace import materialize_with_aggregate, release_materialized

COLUMNS = (
    "day",
    "trans_num",
    "change",
    "old_amt",
    "old_is_fraud",
    "new_amt",
    "new_is_fraud",
)


class ChangeFeed:
    """The dataset `feed`, partitioned by day, and the `states` from which it goes on."""

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self._feed = VersionedDataset(spark, storage.join(base_path, "feed"))
        self._states = LayeredTable(
            spark, storage.join(base_path, "states"), "trans_num"
        )

    def advance(
        self,
        history: DataFrame,
        deliveries_df: DataFrame,
        updates_df: DataFrame,
        rules: Rules,
        schema: Schema,
        through: date | None = None,
    ) -> None:
        """Append the changes for UTC days up to and including `through` (default: all input days).

        `history` is only read on the first run. Published days are immutable, so late-arriving
        events are assigned to the day after the last published day.
        """
        self._resume(history)
        events_df = _build_arrival_events(
            prepare_usable_rows(deliveries_df, schema, rules), updates_df
        )
        if last_published_day := self.last_day():
            events_df = events_df.withColumn(
                "day", greatest("day", date_add(lit(last_published_day), 1))
            )
        if through:
            events_df = events_df.filter(col("day") <= through)
        latest_df = events_df.groupBy("trans_num", "day").agg(
            *_latest_state_aggregates()
        )
        daily_df, row_count = materialize_with_aggregate(latest_df, count("*"))
        states_df = self._states.read(
            daily_df.select("trans_num"), store=True, count=row_count
        )
        transitions_df, last_day = materialize_with_aggregate(
            _steps(states_df, daily_df), F.max("day")
        )

        if last_day or not self._feed.exists():
            self._states.replace(
                transitions_df.filter("is_last").select("trans_num", "new.*")
            )
            self._feed.append(
                _filter_visible_changes(transitions_df),
                ["day"],
                last_day=last_day and last_day.isoformat(),
                states=self._states.dataset.version().number,
            )
        release_materialized(daily_df, transitions_df)

    def last_day(self) -> date | None:
        """Return the last day published to the feed, if any."""
        day = self._feed.notes().get("last_day")
        return date.fromisoformat(day) if day else None

    def changes(self, after: date | None = None) -> DataFrame:
        """Read the feed, optionally only days later than `after`; other partitions are pruned."""
        feed_df = self._feed.read().select(*COLUMNS)
        return feed_df.filter(col("day") > after) if after else feed_df

    def _resume(self, history: DataFrame) -> None:
        if not self._feed.exists():
            row = _row(lit(None).cast("timestamp"))
            null_update = lit(None).cast(
                "struct<decided_at:timestamp,update_id:bigint,is_fraud:int>"
            )
            initial_df = history.filter(_has_id()).select(
                "trans_num", row, null_update.alias("verdict")
            )
            self._states.start(
                initial_df.groupBy("trans_num").agg(*_latest_state_aggregates())
            )
        elif self._states.dataset.version().number != (
            committed_version := self._feed.notes()["states"]
        ):
            self._states.dataset.restore(committed_version)


def _has_id() -> Column:
    return col("trans_num") != ""


def _row(delivered_at: Column) -> Column:
    """Build a sortable transaction version. The maximum wins; a null timestamp sorts as oldest."""
    return struct(delivered_at.alias("delivered_at"), "amt", "is_fraud").alias("row")


def _latest_state_aggregates() -> list[Column]:
    return [F.max("row").alias("row"), F.max("verdict").alias("verdict")]


def _build_arrival_events(valid_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Return events with `trans_num`, the arrival `day`, and either a `row` or a `verdict`."""
    delivered_at = col("delivered_at")
    received_at = col("received_at")
    label_update = struct("decided_at", "update_id", "is_fraud").alias("verdict")
    rows_df = valid_df.select(
        "trans_num", utc_date(delivered_at).alias("day"), _row(delivered_at)
    )
    labels_df = filter_valid_label_updates(updates_df).select(
        "trans_num", utc_date(received_at).alias("day"), label_update
    )
    return rows_df.unionByName(labels_df, allowMissingColumns=True).filter(_has_id())


def _steps(states_df: DataFrame, daily_df: DataFrame) -> DataFrame:
    """Return the `old` and `new` state for each ID and day on which the state changed.

    `is_last` marks each ID's final transition. There is one row per ID and day, so the window size
    is bounded by the number of days.
    """
    id_window = Window.partitionBy("trans_num").orderBy("day")
    running_state = struct(
        *(F.max(name).over(id_window).alias(name) for name in ("row", "verdict"))
    )
    return (
        daily_df.unionByName(states_df, allowMissingColumns=True)
        .select("trans_num", "day", running_state.alias("new"))
        .withColumn("old", lag("new").over(id_window))
        .filter(col("day").isNotNull() & ~col("new").eqNullSafe(col("old")))
        .withColumn("is_last", lead("day").over(id_window).isNull())
    )


def _filter_visible_changes(transitions_df: DataFrame) -> DataFrame:
    """Return change records for the transitions visible to consumers: amount or label changes."""

    def get_visible_values(state_col: str) -> Column:
        row = col(state_col)["row"]
        label_update = col(state_col)["verdict"]
        label = coalesce(label_update["is_fraud"], row["is_fraud"])
        return when(
            row.isNotNull(), struct(row["amt"].alias("amt"), label.alias("is_fraud"))
        )

    old = get_visible_values("old")
    new = get_visible_values("new")
    return transitions_df.filter(~new.eqNullSafe(old)).select(
        "day",
        "trans_num",
        when(old.isNull(), "insert").otherwise("update").alias("change"),
        old["amt"].alias("old_amt"),
        old["is_fraud"].alias("old_is_fraud"),
        new["amt"].alias("new_amt"),
        new["is_fraud"].alias("new_is_fraud"),
    )
