"""Entry points that run the streaming jobs on the tables in a data directory.

Each job processes the available files and returns its output. State is checkpointed in `job_dir`;
reuse the same directory to process only the files added since the last run.
"""

from pyspark.sql import DataFrame, SparkSession

from cardsift.config import load_rules, load_schema
from cardsift.layout import EVENT_TIME_COL
from cardsift.sources.tables import DELIVERIES, HISTORY, LABEL_UPDATES
from cardsift.sources.workspace import resolve_job_dir
from cardsift.streaming import alerts, deliveries
from cardsift.streaming.job import StreamJob


def stream_curate_deliveries(
    spark: SparkSession,
    data_dir: str,
    job_dir: str | None = None,
    rules_file: str | None = None,
    schema_file: str | None = None,
) -> DataFrame:
    """Curate deliveries as they arrive, using outlier bounds from the history table."""
    rules = load_rules(rules_file)
    schema = load_schema(schema_file)
    job = _create_job(spark, job_dir, "stream-curate")
    deliveries_df = DELIVERIES.stream(spark, data_dir)
    history_df = HISTORY.read(spark, data_dir)
    return deliveries.curate(job, deliveries_df, history_df, rules, schema).select(
        "trans_num",
        "cc_num",
        EVENT_TIME_COL,
        "amt",
        "is_fraud",
        "merchant",
        "transaction_period",
        "category",
    )


def stream_deduplicate(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Deduplicate the stream of delivered transactions."""
    job = _create_job(spark, job_dir, "stream-deduplicate")
    return deliveries.deduplicate(job, DELIVERIES.stream(spark, data_dir))


def stream_fraud_by_category(
    spark: SparkSession,
    data_dir: str,
    job_dir: str | None = None,
    rules_file: str | None = None,
    schema_file: str | None = None,
) -> DataFrame:
    """Update the category report incrementally as deliveries arrive."""
    rules = load_rules(rules_file)
    schema = load_schema(schema_file)
    job = _create_job(spark, job_dir, "stream-categories")
    deliveries_df = DELIVERIES.stream(spark, data_dir)
    return deliveries.category_report(job, deliveries_df, rules, schema)


def stream_hourly_fraud(
    spark: SparkSession,
    data_dir: str,
    job_dir: str | None = None,
    rules_file: str | None = None,
    schema_file: str | None = None,
) -> DataFrame:
    """Count fraud per hour, routing rows delivered over three days late to a separate output."""
    rules = load_rules(rules_file)
    schema = load_schema(schema_file)
    job = _create_job(spark, job_dir, "stream-hours")
    deliveries_df = DELIVERIES.stream(spark, data_dir)
    return deliveries.aggregate_hourly_fraud(job, deliveries_df, rules, schema)


def stream_card_state(
    spark: SparkSession,
    data_dir: str,
    job_dir: str | None = None,
    rules_file: str | None = None,
    schema_file: str | None = None,
) -> DataFrame:
    """Maintain one row per card with its current state."""
    rules = load_rules(rules_file)
    schema = load_schema(schema_file)
    job = _create_job(spark, job_dir, "stream-cards")
    deliveries_df = DELIVERIES.stream(spark, data_dir)
    return deliveries.track_card_state(job, deliveries_df, rules, schema)


def stream_fast_alerts(
    spark: SparkSession,
    data_dir: str,
    job_dir: str | None = None,
    rules_file: str | None = None,
) -> DataFrame:
    """Emit rapid-repeat alerts as transactions arrive, even if they are out of order."""
    job = _create_job(spark, job_dir, "stream-fast-alerts")
    return alerts.detect_rapid_repeats(
        job, HISTORY.stream(spark, data_dir), load_rules(rules_file).fast_seconds
    )


def stream_card_bursts(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Find bursts of three or more transactions on a card, at most five minutes apart."""
    job = _create_job(spark, job_dir, "stream-bursts")
    return alerts.detect_card_bursts(job, HISTORY.stream(spark, data_dir))


def stream_merchant_fraud_spikes(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Alert on merchants with three or more fraud rows in a one-day sliding window."""
    job = _create_job(spark, job_dir, "stream-spikes")
    return alerts.detect_merchant_spikes(job, HISTORY.stream(spark, data_dir))


def stream_label_matches(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Emit the fraud labels that are overturned by a label update within thirty days."""
    job = _create_job(spark, job_dir, "stream-labels")
    updates_df = LABEL_UPDATES.stream(spark, data_dir)
    return alerts.detect_overturned_labels(
        job, HISTORY.stream(spark, data_dir), updates_df
    )


def _create_job(spark: SparkSession, job_dir: str | None, name: str) -> StreamJob:
    return StreamJob(spark, resolve_job_dir(spark, job_dir, name))
