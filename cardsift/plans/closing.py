"""Daily close: validate and merge deliveries, apply label updates, remove outliers and publish.

Merged rows and label updates persist between runs, so a run needs only new input and stores only
the resulting changes. Deliveries are marked as loaded in the same commit that merges their rows,
and merging label updates is idempotent, so every step is safe to retry after a failure. Each run
publishes a new dataset version; readers see the previous version until it is complete.

Few transactions have a duplicate ID or a label update, and only those are shuffled by ID. The rest
go straight into the merged table and are shuffled once, into the published category partitions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, desc, lit, xxhash64

from cardsift.config import Rules, Schema
from cardsift.functions.measures import fraud_count_aggs, total
from cardsift.functions.parsing import empty_as_null
from cardsift.operators import cleaning
from cardsift.operators.conform import cast_to_schema
from cardsift.operators.joins import sparse_lookup_join
from cardsift.operators.ranking import top_per_group
from cardsift.operators.sieve import bloom_might_contain
from cardsift.plans import corrections, curation
from cardsift.plans.incremental import DeliveryLedger
from cardsift.sources import datasets, storage
from cardsift.sources.batches import BatchDirectory
from cardsift.sources.layered import LayeredTable
from cardsift.sources.workspace import (
    materialize,
    materialize_with_aggregate,
    release_materialized,
)

# Deduplication keeps the version of a transaction that ranks highest by these columns.
PRECEDENCE_COLUMNS = ("delivered_at", "amt", "is_fraud", "category")

# A delivery is quarantined if more than one in this many rows is invalid.
ROWS_PER_ALLOWED_BAD_ROW = 10

# Maximum number of failed deliveries to list in an IN filter; above this, a join is used.
MOST_NAMED_FILES = 1000


class DailyClose:
    """Manage the daily close's persistent state and its `published` and `held` (quarantine) outputs."""

    def __init__(
        self, spark: SparkSession, folder: str, rules: Rules, schema: Schema
    ) -> None:
        self._spark = spark
        self._rules = rules
        self._schema = schema
        self.published_path = storage.join(folder, "published")
        self.held = BatchDirectory(spark, storage.join(folder, "held"))
        self._ledger = DeliveryLedger(
            spark, storage.join(folder, "ledger"), self._loads
        )
        self._merged = LayeredTable(spark, storage.join(folder, "merged"), "trans_num")
        self._verdicts = LayeredTable(
            spark, storage.join(folder, "verdicts"), "trans_num"
        )

    def run(
        self, history: DataFrame, deliveries_df: DataFrame, updates_df: DataFrame
    ) -> DataFrame:
        """Run the daily close and return its report. `history` is only read on the first run.

        A delivery must be complete when first submitted; resubmissions of the same file are ignored.
        """
        self._take_deliveries(history, deliveries_df)
        corrections.upsert_label_updates(self._verdicts, updates_df)
        self._publish()
        return self.report()

    def report(self) -> DataFrame:
        published_df = datasets.read_dataset(self._spark, self.published_path)
        relabelled_count = count_if("relabelled").alias("relabelled")
        total_amount = total(col("amt")).alias("total_amt")
        return published_df.groupBy("category").agg(
            *fraud_count_aggs(), relabelled_count, total_amount
        )

    def _take_deliveries(self, history: DataFrame, deliveries_df: DataFrame) -> None:
        deliveries_df = self._ledger.unloaded(deliveries_df)
        flagged_df = cleaning.mark_incomplete(
            cast_to_schema(deliveries_df, self._schema), self._rules
        )
        passed = col("rows_dropped") * ROWS_PER_ALLOWED_BAD_ROW <= col("rows_in")
        row_counts_df = flagged_df.groupBy("source_file").agg(
            *cleaning.row_count_aggregates()
        )
        files_df = materialize(row_counts_df.withColumn("passed", passed))
        number = len(self._loads())
        if self._ledger.begin(number, files_df):
            self.held.write(
                number,
                _filter_by_source_files(deliveries_df, files_df.filter("NOT passed")),
            )
            accepted_df = deliveries_df.join(
                files_df.filter("passed"), "source_file", "semi"
            )
            valid_df = cleaning.prepare_usable_rows(
                accepted_df, self._schema, self._rules
            )
            if self._merged.exists():
                self._merge(valid_df, number)
            else:
                self._start(history, valid_df)
        release_materialized(files_df)

    def _start(self, history: DataFrame, valid_df: DataFrame) -> None:
        """Initialize the merged table from the history and the first load in a single write."""
        default_metadata = {
            "source_file": lit(""),
            "delivered_at": lit(None).cast("timestamp"),
        }
        base_df = cleaning.prepare_for_publication(history).withColumns(
            default_metadata
        )
        self._merged.start(
            _deduplicate_by_id(base_df.unionByName(valid_df.select(base_df.columns))),
            loads=1,
        )

    def _merge(self, valid_df: DataFrame, number: int) -> None:
        """Upsert incoming rows that have no ID, have a new ID, or outrank the stored row."""
        incoming_df = materialize(valid_df.select(self._merged.columns()))
        ids_df, id_count = materialize_with_aggregate(
            incoming_df.select("trans_num").dropna().distinct(), F.count("*")
        )
        matched_df = self._merged.read(ids_df, store=True, count=id_count)
        existing_df = materialize(matched_df.withColumn("is_new", lit(False)))
        deduped_df = _deduplicate_by_id(
            incoming_df.withColumn("is_new", lit(True)).unionByName(existing_df)
        )
        self._merged.replace(
            deduped_df.filter("is_new").drop("is_new"), loads=number + 1
        )
        release_materialized(incoming_df, ids_df, existing_df)

    def _loads(self) -> range:
        return range(self._merged.dataset.notes().get("loads", 0))

    def _publish(self) -> None:
        labels_df = self._verdicts.read().select("trans_num", "new_label")
        label = coalesce("new_label", "is_fraud")
        merged_df = self._merged.read(store=True).drop("source_file", "delivered_at")
        relabelled_df = sparse_lookup_join(
            merged_df, labels_df, "trans_num", store=True
        ).withColumns({"relabelled": label != col("is_fraud"), "is_fraud": label})
        outlier_stats = curation.measure(merged_df, self._rules)
        curated_df = curation.clean(
            relabelled_df.drop("new_label"), self._rules, outlier_stats, ["category"]
        )
        datasets.write_dataset(curated_df, self.published_path, ["category"])


def _filter_by_source_files(deliveries_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Return the rows from the given files. Unlike a join, a filter lets the scan prune other files."""
    file_names = [
        name for (name,) in files_df.select("source_file").take(MOST_NAMED_FILES + 1)
    ]
    if len(file_names) > MOST_NAMED_FILES:
        return deliveries_df.join(files_df, "source_file", "semi")
    return deliveries_df.filter(col("source_file").isin(file_names))


def _deduplicate_by_id(df: DataFrame) -> DataFrame:
    has_id = empty_as_null(col("trans_num")).isNotNull()
    # Hashes are smaller than IDs. The window partitions by ID, so hash collisions are harmless.
    id_hash = xxhash64("trans_num")
    hash_counts_df = df.filter(has_id).groupBy(id_hash.alias("hashed")).count()
    duplicates_df, count = materialize_with_aggregate(
        hash_counts_df.filter("count > 1").select("hashed"), F.count("*")
    )
    maybe_duplicate = has_id & bloom_might_contain(id_hash, duplicates_df, count)
    release_materialized(duplicates_df)
    sort_cols = [
        *PRECEDENCE_COLUMNS,
        *sorted(set(df.columns) - {*PRECEDENCE_COLUMNS, "is_new"}),
    ]
    deduped_df = top_per_group(
        df.filter(maybe_duplicate), ["trans_num"], [desc(name) for name in sort_cols], 1
    )
    return deduped_df.drop("position").unionByName(df.filter(~maybe_duplicate))
