"""Idempotent incremental loads that ingest each delivery exactly once across reruns and failures.

A load first records its deliveries in a ledger and then writes its rows, both under the same batch
number. Ledger entries only take effect once the rows are fully written, so the commit is atomic.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from cardsift.config import Rules, Schema
from cardsift.functions.clock import utc_date
from cardsift.functions.measures import fraud_count_aggs, sum_aggs, total
from cardsift.layout import EVENT_TIME_COL
from cardsift.operators import cleaning
from cardsift.operators.conform import cast_to_schema
from cardsift.operators.joins import lookup_join
from cardsift.plans import curation
from cardsift.sources import storage
from cardsift.sources.batches import BATCH_COLUMN, BatchDirectory, KeyedTable
from cardsift.sources.datasets import VersionedDataset
from cardsift.sources.workspace import checkpoint


class DeliveryLedger:
    """Tracks the deliveries loaded into a table, with one row per `source_file`.

    `get_loaded_batches` returns the numbers of the batches whose rows are in the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        get_loaded_batches: Callable[[], Sequence[int]],
    ) -> None:
        self._notes = BatchDirectory(spark, path)
        self._loaded = get_loaded_batches

    def entries(self) -> DataFrame:
        return self._notes.read(self._committed()).drop(BATCH_COLUMN)

    def unloaded(self, deliveries_df: DataFrame) -> DataFrame:
        """Return the rows of deliveries that have not been loaded yet."""
        if not self._committed():
            return deliveries_df
        # The ledger keeps growing, while the list of new files stays small enough to broadcast.
        files_df = deliveries_df.select("source_file").distinct()
        new_files_df = checkpoint(
            files_df.join(self.entries(), "source_file", "left_anti")
        )
        return lookup_join(deliveries_df, new_files_df, ["source_file"], "left_semi")

    def begin(self, batch_number: int, entries_df: DataFrame) -> bool:
        """Record a batch's deliveries. Return False if nothing is new and no batch is needed."""
        if entries_df.isEmpty() and self._loaded():
            return False
        self._notes.write(batch_number, entries_df)
        return True

    def _committed(self) -> list[int]:
        return sorted(set(self._notes.numbers()) & set(self._loaded()))


class DeliveryDataset:
    """An incrementally loaded curated dataset, with outlier bounds computed per delivery.

    `dataset` is a regular versioned dataset and can be compacted between loads. Restoring an
    earlier version also marks later deliveries as not loaded, so they can be loaded again.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self.dataset = VersionedDataset(spark, storage.join(base_dir, "transactions"))
        self._ledger = DeliveryLedger(
            spark, storage.join(base_dir, "ledger"), self._loads
        )

    def load(self, deliveries_df: DataFrame, rules: Rules, schema: Schema) -> None:
        """Append deliveries that are not loaded yet. Each delivery must be passed in full."""
        thresholds = rules.outlier_thresholds
        typed_df = cast_to_schema(self._ledger.unloaded(deliveries_df), schema)
        entries_df = checkpoint(
            cleaning.mark_incomplete(typed_df, rules)
            .groupBy("source_file")
            .agg(
                *cleaning.row_count_aggregates(),
                *cleaning.complete_row_stats(thresholds)
            )
        )
        batch_number = self.dataset.next_number()
        if not self._ledger.begin(batch_number, entries_df):
            return
        column_stats = {
            name: col("_entry")[cleaning.stats_column_name(name)] for name in thresholds
        }
        file_stats_df = entries_df.select("source_file", struct("*").alias("_entry"))
        curated_df = curation.clean(
            lookup_join(typed_df, file_stats_df, ["source_file"], "inner"),
            rules,
            column_stats,
        )
        self.dataset.append(
            curated_df.drop("_entry"),
            ["category"],
            loads=[*self._loads(), batch_number],
        )

    def read(self) -> DataFrame:
        return self.dataset.read()

    def account(self) -> DataFrame:
        """Reconcile row counts per delivery: received, dropped, trimmed and published."""
        published_counts_df = (
            self.read().groupBy("source_file").agg(*fraud_count_aggs())
        )
        counts_df = (
            self._ledger.entries()
            .join(published_counts_df, "source_file", "left")
            .fillna(0)
        )
        rows_trimmed = col("rows_in") - col("rows_dropped") - col("transactions")
        return counts_df.select(
            "source_file",
            "rows_in",
            "rows_dropped",
            rows_trimmed.alias("rows_trimmed"),
            col("transactions").alias("rows_published"),
            col("total_fraud").alias("fraud_published"),
        )

    def _loads(self) -> list[int]:
        return self.dataset.notes().get("loads", [])


class DailyMetrics:
    """Counts and amounts per day and category, updated without rescanning old transactions."""

    KEY = ("day", "category")

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self._table = KeyedTable(spark, storage.join(base_dir, "metrics"), self.KEY)
        self._ledger = DeliveryLedger(
            spark, storage.join(base_dir, "ledger"), self._table.changes.numbers
        )

    def start_from(self, history_df: DataFrame) -> None:
        """Backfill the table from historical transactions, unless it already exists."""
        if not self._table.changes.numbers():
            self._table.upsert(0, self._measure(history_df))

    def add(self, deliveries_df: DataFrame, rules: Rules, schema: Schema) -> None:
        """Aggregate new deliveries into the table, upserting only the affected days."""
        new_rows_df = self._ledger.unloaded(deliveries_df)
        batch_number = self._table.changes.next_number()
        if not self._ledger.begin(
            batch_number, checkpoint(new_rows_df.select("source_file").distinct())
        ):
            return
        updates_df = checkpoint(
            self._measure(cleaning.prepare_usable_rows(new_rows_df, schema, rules))
        )
        if batch_number > 0:
            existing_df = self.read().join(updates_df, list(self.KEY), "left_semi")
            sum_exprs = sum_aggs("transactions", "total_fraud", "total_amt")
            updates_df = (
                updates_df.unionByName(existing_df).groupBy(*self.KEY).agg(*sum_exprs)
            )
        self._table.upsert(batch_number, updates_df)

    def read(self) -> DataFrame:
        return self._table.read()

    @staticmethod
    def _measure(transactions_df: DataFrame) -> DataFrame:
        return (
            transactions_df.filter(col(EVENT_TIME_COL).isNotNull())
            .groupBy(utc_date(col(EVENT_TIME_COL)).alias("day"), "category")
            .agg(*fraud_count_aggs(), total(col("amt")).alias("total_amt"))
        )
