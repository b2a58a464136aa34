"""Streaming jobs over delivered rows. Each returns a snapshot of its output when the job ends."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when, window

from cardsift.config import Rules, Schema
from cardsift.functions.clock import SECONDS_PER_HOUR, seconds_between
from cardsift.functions.measures import fraud_count_aggs
from cardsift.layout import INGESTION_COLUMNS, EVENT_TIME_COL, UNKNOWN_PLACE
from cardsift.operators import cleaning, outliers, screening
from cardsift.operators.conform import cast_to_schema, nullify_empty_strings
from cardsift.plans import curation
from cardsift.reports import headline
from cardsift.streaming.job import StreamJob, deduplicate_within_batches

# Rows that match on these columns are redeliveries of the same transaction.
DEDUP_KEY_COLUMNS = (
    "trans_num",
    "cc_num",
    "trans_date",
    "trans_time",
    "amt",
    "is_fraud",
)


def curate(
    job: StreamJob,
    delivered: DataFrame,
    history_df: DataFrame,
    rules: Rules,
    schema: Schema,
) -> DataFrame:
    """Append curated rows to a dataset that is partitioned by category.

    A stream has no mean of its own, so the outlier bounds are measured on `history` at each start.
    """
    column_stats = {
        column: outliers.compute_column_stats(history_df, column)
        for column in rules.outlier_thresholds
    }
    curated_df = curation.clean(
        cast_to_schema(delivered.drop(*INGESTION_COLUMNS), schema), rules, column_stats
    )
    read_output = job.append("transactions", curated_df, ["category"])
    job.wait()
    return read_output()


def deduplicate(job: StreamJob, delivered: DataFrame) -> DataFrame:
    """Append each transaction once, regardless of how late its duplicates arrive.

    Rows without a `trans_num` are dropped. Restated rows are kept.
    """
    with_id_df = nullify_empty_strings(delivered.select(*DEDUP_KEY_COLUMNS)).dropna(
        subset=["trans_num"]
    )
    read_output = job.append(
        "transactions", deduplicate_within_batches(with_id_df).dropDuplicates()
    )
    job.wait()
    return read_output()


def category_report(
    job: StreamJob, delivered: DataFrame, rules: Rules, schema: Schema
) -> DataFrame:
    """Upsert the transaction count, fraud count and fraud rate for each category."""
    usable_df = cleaning.prepare_usable_rows(delivered, schema, rules)
    report_df = headline.fraud_stats_by_group(usable_df, col("category"), "category")
    read_output = job.upsert("report", report_df, ["category"])
    job.wait()
    return read_output()


def aggregate_hourly_fraud(
    job: StreamJob,
    delivered: DataFrame,
    rules: Rules,
    schema: Schema,
    max_delay_seconds: int = 72 * SECONDS_PER_HOUR,
) -> DataFrame:
    """Upsert counts per hourly event-time window, and append late rows to the `late` output.

    A row is late if its `delivered_at` is more than `max_delay_seconds` after its event time.
    Unlike a watermark, this check does not depend on which other rows have been read.
    """
    usable_df = cleaning.prepare_usable_rows(delivered, schema, rules)
    is_late = (
        seconds_between(col(EVENT_TIME_COL), col("delivered_at")) > max_delay_seconds
    )
    hourly_df = (
        usable_df.filter(~is_late)
        .groupBy(window(EVENT_TIME_COL, "1 hour"))
        .agg(*fraud_count_aggs(), F.max("amt").alias("max_amt"))
        .withColumn("window_start", col("window.start"))
        .select("window_start", "transactions", "total_fraud", "max_amt")
    )
    read_output = job.upsert("hours", hourly_df, ["window_start"])
    job.append("late", usable_df.filter(is_late))
    job.wait()
    return read_output()


def track_card_state(
    job: StreamJob, delivered: DataFrame, rules: Rules, schema: Schema
) -> DataFrame:
    """Upsert each card's transaction count, latest payment by `unix_time`, and multi-state flag."""
    payment = when(col("unix_time").isNotNull(), struct("unix_time", "amt"))
    is_multi_state = screening.has_multiple_states(
        rules.defaults.get("state", UNKNOWN_PLACE)
    )
    cards_df = (
        cleaning.prepare_usable_rows(delivered, schema, rules)
        .groupBy("cc_num")
        .agg(
            count("*").alias("transactions"),
            F.max(payment)["unix_time"].alias("last_unix_time"),
            F.max(payment)["amt"].alias("last_amt"),
            screening.as_flag(is_multi_state).alias(screening.MULTI_STATE_FLAG),
        )
    )
    read_output = job.upsert("cards", cards_df, ["cc_num"])
    job.wait()
    return read_output()
