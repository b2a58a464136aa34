"""Batch job entry points that run on the tables in a data directory.

Jobs that use rules or a schema accept custom files and default to the bundled ones.

Each job stores its output and state in `job_dir`. Pass the same directory to resume from the last
run; if it is omitted, the job starts from scratch in the cluster's shared directory.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsift.config import load_rules, load_schema, load_settings, shipped
from cardsift.functions.measures import fraud_count_aggs
from cardsift.layout import INGESTION_COLUMNS
from cardsift.operators.conform import cast_to_schema, select_schema_columns
from cardsift.operators.screening import FLAGS
from cardsift.plans import (
    addresses,
    closing,
    corrections,
    curation,
    feed,
    impact,
    incremental,
    intake,
    masking,
    retention,
    screening,
    star,
    versions,
)
from cardsift.sources import datasets
from cardsift.sources.storage import join
from cardsift.sources.tables import (
    CARD_STATUS_LOG,
    DELIVERIES,
    HISTORY,
    LABEL_UPDATES,
    PROVIDER_REPORTS,
)
from cardsift.sources.workspace import resolve_job_dir, tidying


def conform_to_schema(
    spark: SparkSession, data_dir: str, schema_file: str | None = None
) -> DataFrame:
    """Cast all delivered rows to the schema without dropping rows or filling nulls."""
    schema = load_schema(schema_file)
    return select_schema_columns(
        cast_to_schema(DELIVERIES.read(spark, data_dir), schema), schema
    )


def curate_provider_reports(
    spark: SparkSession,
    data_dir: str,
    job_dir: str | None = None,
    rules_file: str | None = None,
    schema_file: str | None = None,
) -> DataFrame:
    """Curate provider reports, which have fewer columns, with the card export's schema and rules."""
    rules = load_rules(rules_file)
    schema = load_schema(schema_file)
    output_path = join(resolve_job_dir(spark, job_dir, "provider-reports"), "published")
    settings = load_settings(optimized_data_path=output_path)
    reports_df = PROVIDER_REPORTS.read(spark, data_dir)
    return curation.publish(reports_df, settings, rules, schema)


def publish_custom_layout(
    spark: SparkSession,
    data_dir: str,
    job_dir: str | None = None,
    rules_file: str | None = None,
    schema_file: str | None = None,
) -> DataFrame:
    """Publish all usable rows partitioned by weekday and category; return per-partition stats."""
    rules = load_rules(rules_file)
    schema = load_schema(schema_file)
    output_path = join(resolve_job_dir(spark, job_dir, "by-weekday"), "published")
    settings = load_settings(
        shipped("settings_by_weekday"), optimized_data_path=output_path
    )
    deliveries_df = DELIVERIES.read(spark, data_dir).drop(*INGESTION_COLUMNS)
    published_df = curation.publish(deliveries_df, settings, rules, schema)
    return published_df.groupBy(*settings.partition_keys).agg(
        *fraud_count_aggs(), F.max("amt").alias("max_amt")
    )


def republish_after_rule_change(
    spark: SparkSession,
    data_dir: str,
    job_dir: str | None = None,
    rules_file: str | None = None,
    schema_file: str | None = None,
) -> DataFrame:
    """Publish with the standard rules, overwrite with the strict rules and summarize the result."""
    output_path = join(resolve_job_dir(spark, job_dir, "republish"), "published")
    settings = load_settings(optimized_data_path=output_path)
    schema = load_schema(schema_file)
    deliveries_df = DELIVERIES.read(spark, data_dir).drop(*INGESTION_COLUMNS)
    curation.publish(deliveries_df, settings, load_rules(rules_file), schema)
    published_df = curation.publish(
        deliveries_df, settings, load_rules(shipped("rules_strict")), schema
    )
    datasets.VersionedDataset(spark, output_path).expire()
    return published_df.groupBy("category").agg(
        *fraud_count_aggs(),
        F.min("amt").alias("min_amt"),
        F.max("amt").alias("max_amt")
    )


def changes_between_versions(
    spark: SparkSession,
    data_dir: str,
    job_dir: str | None = None,
    rules_file: str | None = None,
    schema_file: str | None = None,
    proposed_rules_file: str | None = None,
) -> DataFrame:
    """Publish with the standard and then the strict rules; return the added and removed rows.

    `proposed_rules_file` overrides the strict rules. Both versions are retained.
    """
    dataset = datasets.VersionedDataset(
        spark, join(resolve_job_dir(spark, job_dir, "versions"), "published")
    )
    settings = load_settings(optimized_data_path=dataset.path)
    schema = load_schema(schema_file)
    deliveries_df = DELIVERIES.read(spark, data_dir).drop(*INGESTION_COLUMNS)
    proposed_rules = load_rules(proposed_rules_file or shipped("rules_strict"))
    for rules in (load_rules(rules_file), proposed_rules):
        curation.publish(deliveries_df, settings, rules, schema)
    return versions.diff_versions(dataset, *dataset.numbers()[-2:])


def screen_transactions(
    spark: SparkSession,
    data_dir: str,
    job_dir: str | None = None,
    rules_file: str | None = None,
    schema_file: str | None = None,
) -> DataFrame:
    """Write the deduplicated deliveries with the three fraud flags and return the flags."""
    rules = load_rules(rules_file)
    schema = load_schema(schema_file)
    output_path = join(resolve_job_dir(spark, job_dir, "screening"), "screened")
    with tidying():
        screened_df = screening.screen(DELIVERIES.read(spark, data_dir), rules, schema)
        stored_df = datasets.overwrite_and_read(screened_df, output_path)
    return stored_df.select("trans_num", "cc_num", "unix_time", "amt", *FLAGS)


def quarantine_rejected_rows(
    spark: SparkSession,
    data_dir: str,
    job_dir: str | None = None,
    rules_file: str | None = None,
    schema_file: str | None = None,
) -> DataFrame:
    """Split the deliveries into accepted and quarantined rows; return the latter with reasons."""
    rules = load_rules(rules_file)
    schema = load_schema(schema_file)
    output_dir = resolve_job_dir(spark, job_dir, "quarantine")
    rejected_df = intake.quarantine(
        DELIVERIES.read(spark, data_dir),
        join(output_dir, "accepted"),
        join(output_dir, "quarantine"),
        rules,
        schema,
    )
    return rejected_df.select(
        "source_file", "trans_num", "cc_num", "amt", "is_fraud", "reason"
    )


def delivery_quality_gate(
    spark: SparkSession,
    data_dir: str,
    job_dir: str | None = None,
    rules_file: str | None = None,
    schema_file: str | None = None,
) -> DataFrame:
    """Quarantine deliveries with over 10% unusable rows; return the result for each delivery."""
    rules = load_rules(rules_file)
    schema = load_schema(schema_file)
    output_dir = resolve_job_dir(spark, job_dir, "quality-gate")
    deliveries_df = DELIVERIES.read(spark, data_dir)
    released_path = join(output_dir, "released")
    held_path = join(output_dir, "held")
    return intake.apply_quality_gate(
        deliveries_df, released_path, held_path, rules, schema
    )


def incremental_delivery_load(
    spark: SparkSession,
    data_dir: str,
    job_dir: str | None = None,
    rules_file: str | None = None,
    schema_file: str | None = None,
) -> DataFrame:
    """Load new deliveries and return a row count reconciliation of all deliveries loaded so far."""
    rules = load_rules(rules_file)
    schema = load_schema(schema_file)
    dataset = incremental.DeliveryDataset(
        spark, resolve_job_dir(spark, job_dir, "incremental-load")
    )
    dataset.load(DELIVERIES.read(spark, data_dir), rules, schema)
    return dataset.account()


def refresh_daily_metrics(
    spark: SparkSession,
    data_dir: str,
    job_dir: str | None = None,
    rules_file: str | None = None,
    schema_file: str | None = None,
) -> DataFrame:
    """Update the daily metrics table with new deliveries and return it."""
    rules = load_rules(rules_file)
    schema = load_schema(schema_file)
    metrics = incremental.DailyMetrics(
        spark, resolve_job_dir(spark, job_dir, "daily-metrics")
    )
    metrics.start_from(HISTORY.read(spark, data_dir))
    metrics.add(DELIVERIES.read(spark, data_dir), rules, schema)
    return metrics.read()


def upsert_deliveries(
    spark: SparkSession,
    data_dir: str,
    job_dir: str | None = None,
    rules_file: str | None = None,
    schema_file: str | None = None,
) -> DataFrame:
    """Upsert new and restated transactions into the history; the latest delivery wins."""
    rules = load_rules(rules_file)
    schema = load_schema(schema_file)
    merged_df = corrections.upsert(
        HISTORY.read(spark, data_dir),
        DELIVERIES.read(spark, data_dir),
        join(resolve_job_dir(spark, job_dir, "upsert"), "transactions"),
        rules,
        schema,
    )
    return merged_df.select("trans_num", "cc_num", "amt", "is_fraud", "action")


def apply_label_updates(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Update the stored fraud labels from the latest chargeback or analyst decision."""
    output_dir = resolve_job_dir(spark, job_dir, "relabel")
    relabelled_df = corrections.merge_label_updates(
        HISTORY.read(spark, data_dir),
        LABEL_UPDATES.read(spark, data_dir),
        join(output_dir, "transactions"),
        join(output_dir, "unmatched"),
    )
    return relabelled_df.select(
        "trans_num", "cc_num", "amt", "previous_is_fraud", "is_fraud", "update_id"
    )


def publish_masked_transactions(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Publish a demo masked dataset with the public sample secret; `cardsift mask` uses a real one."""
    output_path = join(resolve_job_dir(spark, job_dir, "masked"), "published")
    settings = load_settings(shipped("settings_sample_secret"))
    return masking.publish_masked(HISTORY.read(spark, data_dir), output_path, settings)


def erase_closed_cardholders(
    spark: SparkSession,
    data_dir: str,
    job_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Write the history with PII erased for closed cards that are past the retention period.

    Retention is evaluated on `as_of`, which defaults to the last day in the card status log.
    """
    output_path = join(resolve_job_dir(spark, job_dir, "retention"), "transactions")
    status_log_df = CARD_STATUS_LOG.read(spark, data_dir)
    cutoff = retention.get_retention_cutoff(status_log_df, as_of)
    anonymized_df = retention.anonymize_cardholders(
        HISTORY.read(spark, data_dir), status_log_df, cutoff
    )
    stored_df = datasets.overwrite_and_read(anonymized_df, output_path)
    # Earlier versions still contain the erased PII; expire() warns about any it cannot delete.
    datasets.VersionedDataset(spark, output_path).expire()
    return stored_df.select(
        "trans_num", "cc_num", "amt", *retention.ERASED_VALUES, "erased"
    )


def daily_close(
    spark: SparkSession,
    data_dir: str,
    job_dir: str | None = None,
    rules_file: str | None = None,
    schema_file: str | None = None,
) -> DataFrame:
    """Validate and merge deliveries, apply label updates and publish one consistent dataset.

    Return a report on the published dataset.
    """
    rules = load_rules(rules_file)
    schema = load_schema(schema_file)
    output_dir = resolve_job_dir(spark, job_dir, "daily-close")
    close_job = closing.DailyClose(spark, output_dir, rules, schema)
    return close_job.run(
        *(table.read(spark, data_dir) for table in (HISTORY, DELIVERIES, LABEL_UPDATES))
    )


def transaction_change_feed(
    spark: SparkSession,
    data_dir: str,
    job_dir: str | None = None,
    rules_file: str | None = None,
    schema_file: str | None = None,
    as_of: date | None = None,
    after: date | None = None,
) -> DataFrame:
    """Build a daily change feed of added, restated and relabelled rows, with old and new values.

    Days up to `as_of` are processed, and days later than `after` are returned. Both default to
    no limit.
    """
    rules = load_rules(rules_file)
    schema = load_schema(schema_file)
    change_feed = feed.ChangeFeed(spark, resolve_job_dir(spark, job_dir, "change-feed"))
    input_dfs = (
        table.read(spark, data_dir) for table in (HISTORY, DELIVERIES, LABEL_UPDATES)
    )
    change_feed.advance(*input_dfs, rules, schema, through=as_of)
    return change_feed.changes(after)


def publish_star_schema(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Publish the history as facts with holder and merchant dimensions; return it denormalized."""
    history_df = HISTORY.read(spark, data_dir)
    star_schema = star.StarSchema(spark, resolve_job_dir(spark, job_dir, "star"))
    star_schema.publish(history_df)
    return star_schema.flat().select("holder_key", "merchant_key", *history_df.columns)


def rule_change_impact(
    spark: SparkSession,
    data_dir: str,
    job_dir: str | None = None,
    rules_file: str | None = None,
    schema_file: str | None = None,
    proposed_rules_file: str | None = None,
    proposed_schema_file: str | None = None,
) -> DataFrame:
    """Return the delivered rows whose outcome would change under the proposed rules and schema."""
    current_config = load_rules(rules_file), load_schema(schema_file)
    proposed_config = (
        load_rules(proposed_rules_file or shipped("rules_proposed")),
        load_schema(proposed_schema_file or shipped("schema_proposed")),
    )
    output_path = join(resolve_job_dir(spark, job_dir, "rule-change"), "changed")
    return impact.compare(
        DELIVERIES.read(spark, data_dir), current_config, proposed_config, output_path
    )


def cardholder_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's addresses with their validity intervals (SCD Type 2)."""
    return addresses.build_address_history(HISTORY.read(spark, data_dir))
